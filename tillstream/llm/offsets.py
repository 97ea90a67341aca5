"""Distributed running totals that avoid sorting an entire key or table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.grouping import union_by_name


def add_cumulative_offset(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_cols: Sequence[str],
    increment: Column,
) -> DataFrame:
    """Add `offset`, the exclusive running total of `increment` per key, ordered by `block_col` and then `order_cols`.

    Each block is sorted separately, starting with a carry row that holds the total of all preceding blocks. Only
    one subtotal per block is shuffled by `keys` alone.
    """

    def sum_preceding(
        partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("_step").over(window), F.lit(0))

    data_rows = df.withColumns(
        {"_step": increment.cast("long"), "_carries": F.lit(False)}
    )
    block_totals = data_rows.groupBy(*keys, block_col).agg(
        F.sum("_step").alias("_step")
    )
    carry_rows = block_totals.withColumns(
        {"_step": sum_preceding(keys, [block_col]), "_carries": F.lit(True)}
    )
    offsets = union_by_name([data_rows, carry_rows]).withColumn(
        "offset", sum_preceding([*keys, block_col], [F.desc("_carries"), *order_cols])
    )
    return offsets.filter(~F.col("_carries")).drop("_step", "_carries")
