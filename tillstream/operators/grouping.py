"""Per-key operations that stay parallel under heavy key skew."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column

# Block sizes for `compute_prefix_aggregates`. The large size suits positions in the trillions, such as offsets.
SMALL_BLOCK_SIZE = 1 << 14
LARGE_BLOCK_SIZE = 1 << 22


def get_min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the minimum row per key by `order_by`, plus any `extra_aggs`. Nulls sort lowest.

    Partial aggregation means each task shuffles one candidate per key, regardless of how many duplicates it
    has. The remaining columns break ties, so the result is deterministic across task retries.
    """
    return _select_row_per_key(df, keys, order_by, F.min, extra_aggs)


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the maximum row per key by `order_by`. Nulls sort lowest, as in `get_min_row_per_key`."""
    return _select_row_per_key(df, keys, order_by, F.max, extra_aggs)


def nulls_last(column: ColumnOrName) -> Column:
    """Return a sort key that orders by `column` with nulls last."""
    column = as_column(column)
    return F.struct(column.isNull(), column)


def compute_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_cols: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
    block_size: int = SMALL_BLOCK_SIZE,
    unique: bool = False,
) -> DataFrame:
    """Aggregate `value_cols` per key and position, and add `<value>_before`, the aggregate over all lower positions.

    `position_col` must be a non-null integer column and `agg_func` must be sum, min or max. A plain window
    would sort all rows of a key in one task. Instead, each window partition holds one block of `block_size`
    positions, preceded by a carry-in row with the aggregate of all earlier blocks, so only one total per block
    is shuffled by key alone. Set `unique` to skip the initial aggregation when rows are already unique per key
    and position.
    """
    blocked_df = df.withColumn(
        "_block", F.call_function("div", F.col(position_col), F.lit(block_size))
    )
    agg_exprs = [agg_func(name).alias(name) for name in value_cols]

    def aggregate_preceding(order_col: str, *partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {name: agg_func(name).over(window) for name in value_cols}

    # Carry-in rows have a null position, so they sort first within their block.
    carry_in_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*agg_exprs)
        .withColumns(aggregate_preceding("_block", *keys))
    )
    group_cols = [*keys, "_block", position_col]
    positions_df = (
        blocked_df.select(*group_cols, *value_cols)
        if unique
        else blocked_df.groupBy(*group_cols).agg(*agg_exprs)
    )
    prefix_exprs = {
        f"{name}_before": expr
        for name, expr in aggregate_preceding(position_col, "_block", *keys).items()
    }
    return (
        union_by_name(
            [positions_df, carry_in_df.dropna("all", subset=list(value_cols))]
        )
        .withColumns(prefix_exprs)
        .filter(F.col(position_col).isNotNull())
        .drop("_block")
    )


def build_struct(**fields: ColumnOrName) -> Column:
    """Build a struct from named columns, for use with `explode_structs`."""
    return F.struct(*(as_column(value).alias(name) for name, value in fields.items()))


def explode_structs(*structs: Column) -> Column:
    """Explode same-schema structs into rows. In a global aggregation, this yields a fixed set of rows in one pass."""
    return F.inline(F.array(*structs))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row without a join."""
    union_df = union_by_name(single_row_dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    ranked_row = build_struct(rank=F.struct(*order_by), row=F.struct(*non_key_cols))
    selected_df = df.groupBy(*keys).agg(
        agg_func(ranked_row).alias("_picked"), *extra_aggs
    )
    return selected_df.select("*", "_picked.row.*").drop("_picked")
