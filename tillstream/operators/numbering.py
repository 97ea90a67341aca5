"""Assign consecutive row numbers per key without shuffling or sorting the rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.lookups import join_lookup
from tillstream.sources.workspace import materialize


def add_row_index(
    df: DataFrame, key_column: str, block_column: str, index_column: str
) -> DataFrame:
    """Add a zero-based `index_column` per key, ordered by `block_column` and then by existing row order.

    Key and block must be non-null, and rows sharing both must be contiguous within one partition. Rows are
    materialized with their positions, and only one row per block is shuffled to compute the index offsets.
    """
    with_ids = materialize(
        df.withColumn(index_column, F.monotonically_increasing_id()), "placed-rows"
    )
    block_stats = with_ids.groupBy(key_column, block_column).agg(
        F.count("*").alias("_rows"), F.min(index_column).alias("_first")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(key_column).orderBy(block_column)
    )
    offsets = block_stats.select(
        key_column,
        block_column,
        (cumulative_count - F.col("_rows") - F.col("_first")).alias("_shift"),
    )
    with_offsets = join_lookup(
        with_ids, materialize(offsets, "row-shifts"), [key_column, block_column]
    )
    return with_offsets.withColumn(
        index_column, F.col(index_column) + F.col("_shift")
    ).drop("_shift")
