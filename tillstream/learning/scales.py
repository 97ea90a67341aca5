"""Feature scaling for quantities and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column

# log(0) is undefined, so zero is replaced with one cent.
_MIN_MAGNITUDE = 0.01


def log_magnitude(value: ColumnOrName) -> Column:
    """Return the natural log of the absolute value, or 0 for null, NaN and infinity. Never returns null."""
    magnitude = F.abs(as_column(value).cast("double"))
    return F.when(
        magnitude < float("inf"),
        F.log(F.when(magnitude == 0, _MIN_MAGNITUDE).otherwise(magnitude)),
    ).otherwise(0.0)
