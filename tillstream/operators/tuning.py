"""What-if reports for tuning rule sets, anomaly thresholds and the watermark delay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import sum_money, sum_money_if
from tillstream.functions.times import MINUTE, floor_time, shift_time
from tillstream.operators.grouping import (
    explode_structs,
    build_struct,
    compute_prefix_aggregates,
    union_by_name,
)
from tillstream.operators.quality import check_quality, coarse_reason, detailed_reason
from tillstream.operators.reviews import order_verdicts
from tillstream.rules import DEFAULT_RULES, Rules
from tillstream.sources.workspace import materialize


def compare_rule_sets(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count raw events by quality status, detailed reason and coarse reason."""
    reasons = (
        detailed_reason(rules).alias("anomaly_reason"),
        coarse_reason(rules).alias("coarse_reason"),
    )
    checked_events = check_quality(events, rules)
    return checked_events.groupBy("quality_status", *reasons).agg(
        F.count("*").alias("event_count")
    )


def anomaly_threshold_sweep(
    events: DataFrame,
    reviews: DataFrame,
    quantity_thresholds: Sequence[int] = (10, 20, 30, 50),
    amount_thresholds: Sequence[int] = (1000, 2500, 5000, 7500),
) -> DataFrame:
    """Compute flagged order counts, and precision and recall against confirmed fraud, for each threshold pair.

    An order is flagged if any of its rows is, so its maximum quantity and amount are enough to evaluate all pairs.
    Orders are bucketed by the thresholds they reach, leaving only a few dozen rows to expand across the grid.
    """
    orders = (
        events.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max("quantity").alias("quantity"),
            F.max("order_amount").alias("order_amount"),
        )
        .join(order_verdicts(reviews), "order_id", "left")
    )
    buckets = orders.groupBy(
        _highest_threshold_reached("quantity", quantity_thresholds),
        _highest_threshold_reached("order_amount", amount_thresholds),
        "is_fraud",
    ).count()
    # Add a zero-count bucket so that every threshold pair is reported even when there are no orders.
    padded = union_by_name(
        [buckets, events.sparkSession.range(1).select(F.col("id").alias("count"))]
    )
    grid = padded.withColumn(
        "quantity_limit", F.explode(F.lit(sorted(set(quantity_thresholds))))
    )
    grid = grid.withColumn(
        "amount_limit", F.explode(F.lit(sorted(set(amount_thresholds))))
    )

    is_flagged = F.expr("quantity >= quantity_limit OR order_amount >= amount_limit")
    is_fraud = F.col("is_fraud")
    reviewed = _count_orders_if(is_flagged & is_fraud.isNotNull())
    true_positives = _count_orders_if(is_flagged & is_fraud)
    return grid.groupBy("quantity_limit", "amount_limit").agg(
        _count_orders_if(is_flagged).alias("flagged_orders"),
        reviewed.alias("reviewed_orders"),
        true_positives.alias("fraud_orders"),
        F.try_divide(true_positives, reviewed).alias("fraud_precision"),
        F.try_divide(true_positives, _count_orders_if(is_fraud)).alias("fraud_recall"),
    )


def watermark_delay_sweep(
    facts: DataFrame, delays_in_minutes: Sequence[int] = (1, 5, 10, 30, 60, 1440)
) -> DataFrame:
    """Compute the orders and sales that the minute metrics would have dropped as late for each watermark delay.

    A batch's watermark is the maximum event time of all earlier batches minus the delay. A row is dropped if its
    one-minute window ends at or before the watermark.
    """
    minute_end = shift_time(floor_time("event_timestamp", MINUTE), MINUTE)
    timestamped_facts = facts.filter(F.col("event_timestamp").isNotNull())
    totals = timestamped_facts.groupBy("batch_id", minute_end.alias("minute_end")).agg(
        F.count("*").alias("count"),
        sum_money("order_amount").alias("sales"),
        F.max("event_timestamp").alias("latest"),
    )
    minute_totals = materialize(totals, "batch-minutes")
    prior_max_times = compute_prefix_aggregates(
        minute_totals, [], "batch_id", ["latest"], F.max
    )
    return minute_totals.join(prior_max_times, "batch_id").agg(
        explode_structs(*map(_compute_watermark_loss, delays_in_minutes))
    )


def _highest_threshold_reached(column: str, thresholds: Sequence[int]) -> Column:
    return F.coalesce(
        *(F.when(F.col(column) >= t, t) for t in sorted(thresholds, reverse=True))
    ).alias(column)


def _count_orders_if(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))


def _compute_watermark_loss(delay_minutes: int) -> Column:
    is_dropped = F.col("minute_end") <= shift_time(
        "latest_before", -delay_minutes * MINUTE
    )
    return build_struct(
        delay_minutes=F.lit(delay_minutes),
        dropped_orders=_count_orders_if(is_dropped),
        dropped_sales=sum_money_if(is_dropped, "sales"),
        dropped_share=_count_orders_if(is_dropped) / F.sum("count"),
    )
