"""Calibrate high-value limits per category and currency using one-sided sigma clipping.

Clipping repeatedly removes amounts above the mean plus three standard deviations until it converges. The
retained amounts are always a prefix of the sorted amounts, so cumulative sums over the distinct amounts give
the limit for every possible prefix in one pass. Clipping then scans these prefixes in descending order, so the
facts are read once regardless of the number of iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import from_cents, to_cents
from tillstream.operators.grouping import build_struct, compute_prefix_aggregates
from tillstream.operators.lookups import join_lookup
from tillstream.sources.workspace import materialize

# Cumulative statistics are scanned in pages of this many distinct amounts, about 130 kB each.
AMOUNTS_PER_PAGE = 4096

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def calibrate_amount_limits(
    facts_df: DataFrame,
    num_stddevs: float = 3.0,
    amounts_per_page: int = AMOUNTS_PER_PAGE,
) -> DataFrame:
    """Return the final limit, retained count and mean, and clipping iterations per category and currency."""
    grouped_amounts = facts_df.groupBy(
        F.struct("category", "currency").alias("group"),
        to_cents("order_amount").alias("cents"),
    )
    histogram_df = materialize(grouped_amounts.count(), "amounts")
    pages_df = materialize(
        _group_into_pages(
            _compute_cumulative_stats(histogram_df, num_stddevs), amounts_per_page
        ),
        "amount-pages",
    )

    state_df = pages_df.groupBy("group").agg(
        F.max("kept_count").alias("order_count"),
        _init_clipping_state(F.max("highest")).alias("walk"),
    )
    while True:
        state_df = materialize(_clip_next_page(state_df, pages_df), "amount-walks")
        if state_df.filter("NOT walk.settled").isEmpty():
            break
    return state_df.select(
        "group.*",
        "order_count",
        "walk.kept_count",
        from_cents("walk.mean").alias("kept_mean"),
        from_cents("walk.limit").alias("amount_limit"),
        F.col("walk.steps").alias("round_count"),
    )


def _compute_cumulative_stats(histogram_df: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each group's cumulative count, mean and limit (in cents) at every distinct amount."""
    cents = F.col("cents").cast(_EXACT_DECIMAL_TYPE)
    moments_df = histogram_df.withColumns(
        {"total": cents * F.col("count"), "squares": cents * cents * F.col("count")}
    )
    sum_cols = ["count", "total", "squares"]
    count, total, sum_squares = (
        F.col(name) + F.zeroifnull(f"{name}_before") for name in sum_cols
    )
    # Integer arithmetic keeps the variance exact; doubles would suffer catastrophic cancellation.
    scaled_stddev = F.sqrt(count * sum_squares - total * total)
    limit = F.floor((2 * (total + num_stddevs * scaled_stddev) + count) / (2 * count))
    counted_df = moments_df.withColumn("amounts", F.lit(1))
    cumulative_df = compute_prefix_aggregates(
        counted_df, ["group"], "cents", [*sum_cols, "amounts"], unique=True
    )
    return cumulative_df.select(
        "group",
        "cents",
        F.zeroifnull("amounts_before").alias("rank"),
        count.alias("kept_count"),
        (total.cast("double") / count).alias("mean"),
        limit.alias("limit"),
    )


def _group_into_pages(stats_df: DataFrame, amounts_per_page: int) -> DataFrame:
    prefix_stats = F.struct("cents", "kept_count", "mean", "limit")
    return stats_df.groupBy(
        "group", F.floor(F.col("rank") / amounts_per_page).alias("page")
    ).agg(
        F.min("cents").alias("lowest"),
        F.max("cents").alias("highest"),
        F.max("kept_count").alias("kept_count"),
        F.sort_array(F.collect_list(prefix_stats), asc=False).alias("remainders"),
    )


def _init_clipping_state(limit: Column) -> Column:
    zero = F.lit(0)
    return build_struct(
        limit=limit,
        kept_count=zero.cast("long"),
        mean=F.lit(0.0),
        steps=zero,
        settled=F.lit(False),
    )


def _clip_next_page(state_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Continue clipping on each group's highest page with an amount within its limit. No other page's array is shuffled."""
    candidates_df = join_lookup(
        pages_df.select("group", "page", "lowest"), state_df, ["group"]
    ).filter("lowest <= walk.limit")
    page_keys_df = materialize(
        candidates_df.groupBy(*state_df.columns).agg(F.max("page").alias("page")),
        "next-pages",
    )
    next_pages_df = join_lookup(pages_df, page_keys_df, ["group", "page"])
    return next_pages_df.select(
        "group",
        "order_count",
        F.aggregate("remainders", "walk", _apply_clipping_step).alias("walk"),
    )


def _apply_clipping_step(walk: Column, remainder: Column) -> Column:
    has_outliers = remainder["limit"] < remainder["cents"]
    next_state = build_struct(
        limit=remainder["limit"],
        kept_count=remainder["kept_count"],
        mean=remainder["mean"],
        steps=walk["steps"] + has_outliers.cast("int"),
        settled=~has_outliers,
    )
    return F.when(
        walk["settled"] | (remainder["cents"] > walk["limit"]), walk
    ).otherwise(next_state)
