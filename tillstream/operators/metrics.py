"""Compute windowed sales metrics and read their latest versions from the metric update log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.distinct import estimate_distinct
from tillstream.functions.money import average_money, sum_cents, sum_money
from tillstream.functions.times import (
    HOUR,
    MINUTE,
    to_interval_string,
    floor_time,
    shift_time,
)
from tillstream.operators.quality import CHECKED_FIELDS
from tillstream.schemas import METRIC_GROUP_KEYS, METRIC_UPDATE_SCHEMA, SLICER_COLUMNS

MINUTE_METRIC_COLUMNS = [
    name for name in METRIC_UPDATE_SCHEMA.names if name != "batch_id"
]
# Event fields required to compute the minute metrics.
METRIC_FIELDS = ("event_time", "customer_id", *SLICER_COLUMNS, *CHECKED_FIELDS)
MEASURES = ("order_count", "gross_sales", "avg_order_value", "anomaly_count")
ROLLING_LENGTH, ROLLING_STEP = HOUR, 5 * MINUTE


def build_order_measures() -> list[Column]:
    """Build the aggregate expressions that compute `MEASURES` from valid events."""
    return _build_measures(F.count("*"), "order_amount", F.count_if("is_anomaly"))


def build_rollup_measures() -> list[Column]:
    """Build the expressions that roll up pre-aggregated `MEASURES`. The average is weighted by order count."""
    return _build_measures(F.sum("order_count"), "gross_sales", F.sum("anomaly_count"))


def compute_minute_metrics(
    valid_events: DataFrame,
    exact_customers: bool = False,
    watermark_delay: timedelta | None = None,
) -> DataFrame:
    """Compute the measures and distinct customer count per minute, channel, category and currency.

    Events with a null timestamp are excluded. Customer counts are approximate (about 2% error, bounded memory)
    unless `exact_customers` is set, which streaming does not support. In streaming, a window closes once the
    event time seen in earlier batches has passed the window end by `watermark_delay`.
    """
    event_time = F.col("event_timestamp")
    events = valid_events.filter(event_time.isNotNull()).withColumn(
        "window_start", floor_time(event_time, MINUTE)
    )
    group_keys = list(METRIC_GROUP_KEYS)
    if watermark_delay is not None:
        # The watermark starts at the Unix epoch and would silently drop older events, so clamp them to its first minute.
        events = events.withColumn(
            "event_timestamp", F.greatest(event_time, F.timestamp_seconds(F.lit(0)))
        )
        events = events.withWatermark(
            "event_timestamp", to_interval_string(watermark_delay)
        )
        group_keys.append(F.window(event_time, to_interval_string(MINUTE)))
    count_customers = F.count_distinct if exact_customers else estimate_distinct
    totals = events.groupBy(*group_keys).agg(
        *build_order_measures(),
        count_customers("customer_id").alias("unique_customers")
    )
    return totals.withColumn("window_end", shift_time("window_start", MINUTE)).select(
        *MINUTE_METRIC_COLUMNS
    )


def rolling_kpis(
    facts: DataFrame, length: timedelta = ROLLING_LENGTH, step: timedelta = ROLLING_STEP
) -> DataFrame:
    """Compute the measures per currency over sliding windows of `length` that start every `step`."""
    return merge_panes_into_windows(aggregate_kpi_panes(facts, step), length, step)


def aggregate_kpi_panes(facts: DataFrame, step: timedelta = ROLLING_STEP) -> DataFrame:
    """Aggregate facts per currency into tumbling panes of `step`. A fact is in one pane but many sliding windows."""
    return _aggregate_by_window(
        facts,
        F.window("event_timestamp", to_interval_string(step)),
        build_order_measures(),
    )


def merge_panes_into_windows(
    panes: DataFrame, length: timedelta = ROLLING_LENGTH, step: timedelta = ROLLING_STEP
) -> DataFrame:
    """Roll up `aggregate_kpi_panes` output into sliding windows. `length` must be a multiple of the panes' `step`."""
    if length % step:
        raise ValueError("a window must hold a whole number of panes")
    return _aggregate_by_window(
        panes,
        F.window("window_start", to_interval_string(length), to_interval_string(step)),
        build_rollup_measures(),
    )


def get_latest_metrics(updates: DataFrame) -> DataFrame:
    """Return the latest version of each group in the metric update log.

    The log holds running totals, so summing its rows would overcount. Rows with the same group and batch are
    duplicates, so a per-column `max_by` yields a consistent row while still allowing column pruning.
    """
    value_columns = [
        name for name in METRIC_UPDATE_SCHEMA.names if name not in METRIC_GROUP_KEYS
    ]
    latest = updates.groupBy(*METRIC_GROUP_KEYS).agg(
        *(F.max_by(name, "batch_id").alias(name) for name in value_columns)
    )
    return latest.select(*METRIC_UPDATE_SCHEMA.names)


def _aggregate_by_window(
    df: DataFrame, window: Column, measures: list[Column]
) -> DataFrame:
    totals = df.groupBy(window, "currency").agg(*measures)
    return totals.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "currency",
        *MEASURES
    )


def _build_measures(
    order_count: Column, amount_column: str, anomaly_count: Column
) -> list[Column]:
    exprs = (
        order_count,
        sum_money(amount_column),
        average_money(sum_cents(amount_column), order_count),
        anomaly_count,
    )
    return [expr.alias(name) for name, expr in zip(MEASURES, exprs, strict=True)]
