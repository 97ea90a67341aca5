"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def prevent_filter_pushdown(col: Column) -> Column:
    """Wrap an expensive `select` expression so that downstream filters do not re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot push the filter
    below a generator, and this generator yields exactly one row per input row.
    """
    return F.explode(F.array(col))
