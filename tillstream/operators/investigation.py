"""Reports for analysts investigating anomalies."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import from_cents, sum_money, to_cents
from tillstream.functions.times import DAY, HOUR, floor_time, to_micros
from tillstream.operators.grouping import (
    explode_structs,
    build_struct,
    compute_prefix_aggregates,
    union_by_name,
)
from tillstream.operators.lookups import join_lookup
from tillstream.sources.workspace import materialize

# Cap the size of the review list because it is broadcast.
MAX_REVIEW_LIST = 100_000

# Target number of points per time block, across all timelines, at the typical event rate.
_POINTS_PER_BLOCK = 50_000
_CONTEXT_COLUMNS = (
    "event_timestamp",
    "order_id",
    "customer_id",
    "category",
    "currency",
    "order_amount",
)


def anomaly_recent_context(
    anomalies: DataFrame,
    facts: DataFrame,
    customer_lookback: timedelta = 7 * DAY,
    category_lookback: timedelta = HOUR,
) -> DataFrame:
    """Enrich each anomaly with the count and mean amount of preceding facts for its customer and its category.

    Only facts in the same currency count. Each lookback total is the difference of two running totals. This
    avoids a range join, which would match most of the table for a shared account or a large category.
    """
    peer_groups = {
        "customer": ("customer_id", customer_lookback),
        "category": ("category", category_lookback),
    }
    context = materialize(anomalies.select(*_CONTEXT_COLUMNS), "anomalies")
    lookback_stats = materialize(
        _compute_lookback_stats(
            _explode_by_peer_group(context, peer_groups),
            _explode_by_peer_group(facts, peer_groups),
        ),
        "spans",
    )

    stat_columns = []
    for name, (column, _) in peer_groups.items():
        group_stat_columns = [f"{name}_orders", f"{name}_avg_amount"]
        join_keys = [column, "currency", "event_timestamp"]
        group_stats = (
            lookback_stats.filter(F.col("peers") == name)
            .drop("peers")
            .toDF(*join_keys, *group_stat_columns)
        )
        context = join_lookup(context, group_stats, join_keys, "left").fillna(
            {f"{name}_orders": 0}
        )
        stat_columns += group_stat_columns
    return context.select(*_CONTEXT_COLUMNS, *stat_columns)


def anomaly_trend_spikes(
    anomalies: DataFrame, baseline_hours: int = 24, factor: int = 3, min_count: int = 3
) -> DataFrame:
    """Count anomalies per reason and hour, flagging spikes above `factor` times the trailing hourly mean."""
    hourly_counts = (
        anomalies.filter(F.col("event_timestamp").isNotNull())
        .groupBy(
            "anomaly_reason", floor_time("event_timestamp", HOUR).alias("hour_start")
        )
        .agg(F.count("*").alias("anomaly_count"))
    )
    lookback_seconds = int((baseline_hours * HOUR).total_seconds())
    baseline_window = (
        Window.partitionBy("anomaly_reason")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-lookback_seconds, -1)
    )
    count = F.col("anomaly_count")
    baseline_total = F.coalesce(F.sum(count).over(baseline_window), F.lit(0))
    is_spike = (count >= min_count) & (count * baseline_hours > baseline_total * factor)
    return hourly_counts.withColumns(
        {"baseline": baseline_total / baseline_hours, "is_spike": is_spike}
    )


def compute_median_prices(priced_events: DataFrame) -> DataFrame:
    """Compute each product's `price_count` and exact `median_cents` from a histogram of its prices."""
    histogram = priced_events.groupBy(
        "product_id", to_cents("unit_price").alias("cents")
    ).count()
    price_counts = histogram.groupBy("product_id").agg(
        F.sum("count").alias("price_count")
    )
    cumulative = compute_prefix_aggregates(
        histogram, ["product_id"], "cents", ["count"]
    ).join(price_counts, "product_id")
    count_below = F.zeroifnull("count_before")
    midpoint = F.col("price_count") / 2
    median_bins = cumulative.filter(
        (count_below <= midpoint) & (count_below + F.col("count") >= midpoint)
    )
    return median_bins.groupBy("product_id", "price_count").agg(
        F.avg("cents").alias("median_cents")
    )


def price_outliers(
    events: DataFrame, factor: int = 5, min_prices: int = 3
) -> DataFrame:
    """Return events whose unit price is at least `factor` times above or below their product's median."""
    price = F.col("unit_price")
    priced_events = events.filter(
        F.col("product_id").isNotNull() & (price > 0) & (price < float("inf"))
    )
    medians = materialize(
        compute_median_prices(priced_events).filter(F.col("price_count") >= min_prices),
        "median-prices",
    )
    cents = to_cents(price).cast("double")
    median = F.col("median_cents")
    direction = F.when(cents >= factor * median, "high").when(
        factor * cents <= median, "low"
    )
    return (
        join_lookup(priced_events, medians, ["product_id"])
        .filter(direction.isNotNull())
        .select(
            "event_id",
            "order_id",
            "product_id",
            "unit_price",
            from_cents(median).alias("median_price"),
            direction.alias("direction"),
        )
    )


def riskiest_customers(
    insights: DataFrame, facts: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top customers by total risk score, with their accepted orders and sales."""
    if limit > MAX_REVIEW_LIST:
        raise ValueError(f"a review list holds at most {MAX_REVIEW_LIST} customers")
    sort_order = (F.desc("total_risk"), F.asc("customer_id"))
    top_customers = (
        insights.filter(F.col("customer_id") != "")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("insight_count"),
            F.count_if(F.col("risk_level") == "HIGH").alias("high_count"),
            F.sum("risk_score").alias("total_risk"),
        )
        .orderBy(*sort_order)
        .limit(limit)
    )
    accepted_totals = (
        facts.join(F.broadcast(top_customers), "customer_id", "semi")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("accepted_orders"),
            sum_money("order_amount").alias("accepted_sales"),
        )
    )
    return top_customers.join(
        F.broadcast(accepted_totals), "customer_id", "left"
    ).select(
        "customer_id",
        F.row_number().over(Window.orderBy(*sort_order)).alias("risk_rank"),
        "insight_count",
        "high_count",
        "total_risk",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("accepted_orders", "accepted_sales")
        ),
    )


def _explode_by_peer_group(
    df: DataFrame, peer_groups: dict[str, tuple[str, timedelta]]
) -> DataFrame:
    """Explode each row into one row per peer group, keyed by its customer or category and its currency."""
    group_structs = (
        build_struct(
            peers=F.lit(name),
            member=column,
            span=F.lit(to_micros(lookback)).cast("long"),
        )
        for name, (column, lookback) in peer_groups.items()
    )
    exploded = df.select(
        explode_structs(*group_structs),
        "currency",
        F.unix_micros("event_timestamp").alias("time"),
        "order_amount",
    )
    return exploded.filter(
        "member IS NOT NULL AND currency IS NOT NULL AND time IS NOT NULL"
    )


def _estimate_block_micros(points: DataFrame) -> int:
    """Estimate the block size from the event rate in the interquartile range, which is robust to outlier dates."""
    count, quartiles = points.agg(
        F.count("*"), F.percentile_approx("time", [0.25, 0.75], 100)
    ).first()
    return (
        max(
            1,
            2 * (quartiles[1] - quartiles[0]) * min(count, _POINTS_PER_BLOCK) // count,
        )
        if count
        else 1
    )


def _compute_lookback_stats(anomalies: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the fact count and mean amount in the window before each distinct anomaly time, if it is non-empty."""
    partition_keys = ["member", "currency", "peers", "span"]
    time, lookback = F.col("time"), F.col("span")
    one, zero = F.lit(1), F.lit(0)
    window_start = build_struct(time=time - lookback, starts=one, ends=zero)
    window_end = build_struct(time=time, starts=zero, ends=one)
    bounds = anomalies.select(
        *partition_keys, explode_structs(window_start, window_end)
    )
    matched_facts = join_lookup(
        facts, anomalies.select(*partition_keys).distinct(), partition_keys, "semi"
    )
    sales = matched_facts.select(
        *partition_keys,
        "time",
        one.alias("orders"),
        to_cents("order_amount").alias("cents"),
    )
    value_columns = ["orders", "cents", "starts", "ends"]
    points = (
        union_by_name([sales, bounds])
        .groupBy(*partition_keys, "time")
        .agg(*(F.sum(name).alias(name) for name in value_columns))
    )
    points = materialize(points, "timeline-points")
    running_totals = compute_prefix_aggregates(
        points,
        partition_keys,
        "time",
        value_columns,
        block_size=_estimate_block_micros(points),
        unique=True,
    )

    # Subtract the running totals at each window's start from those at its end.
    end_term = build_struct(end=time, sign=F.when(F.col("ends") > 0, 1))
    start_term = build_struct(end=time + lookback, sign=F.when(F.col("starts") > 0, -1))
    signed_totals = (
        running_totals.filter("starts + ends > 0")
        .select("*", explode_structs(end_term, start_term))
        .filter("sign IS NOT NULL")
    )
    order_count, total_cents = (
        F.sum(F.col("sign") * F.col(name)) for name in ("orders_before", "cents_before")
    )
    return (
        signed_totals.groupBy(
            "peers",
            "member",
            "currency",
            F.timestamp_micros("end").alias("event_timestamp"),
        )
        .agg(
            order_count.alias("orders"),
            F.try_divide(from_cents(total_cents), order_count).alias("avg_amount"),
        )
        .filter("orders > 0")
    )
