"""String normalization and formatting."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column


def lower_trim(col: ColumnOrName) -> Column:
    """Lowercase a string and trim leading and trailing spaces. Tabs and other whitespace are preserved."""
    return F.lower(F.trim(col))


def text_or_default(col: ColumnOrName, default: str) -> Column:
    """Cast a column to string, replacing nulls with `default`."""
    return F.coalesce(as_column(col).cast("string"), F.lit(default))


def fill_template(template: str, **values: Column) -> Column:
    """Replace each `{name}` placeholder in the template with the value of the matching column."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(values[name])
    return F.concat(*parts)
