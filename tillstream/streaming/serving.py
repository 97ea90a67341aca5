"""Streaming jobs that maintain the serving tables for latest metrics, rolling KPIs and quality alerts."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from tillstream.functions.times import (
    DAY,
    MINUTE,
    to_interval_string,
    shift_time,
    utc_date,
)
from tillstream.operators.messages import parse_events
from tillstream.operators.metrics import (
    ROLLING_LENGTH,
    ROLLING_STEP,
    get_latest_metrics,
    aggregate_kpi_panes,
    merge_panes_into_windows,
)
from tillstream.operators.monitoring import quality_by_period
from tillstream.operators.quality import CHECKED_FIELDS, validate_and_flag
from tillstream.rules import DEFAULT_RULES, LIVE_ALERT_LIMITS, AlertLimits, Rules
from tillstream.schemas import METRIC_UPDATE_SCHEMA, build_schema
from tillstream.sources.tables import Layout, ServingTable, get_date_partition_values
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.runner import MicroBatch, StreamOptions, start_foreach_batch

LATEST_METRICS = Layout(
    "latest_metrics", METRIC_UPDATE_SCHEMA, "metric_date", "window_start", hourly=True
)
ROLLING_KPIS = Layout(
    "rolling_kpis",
    build_schema(
        window_start=TimestampType(),
        window_end=TimestampType(),
        currency=StringType(),
        order_count=LongType(),
        gross_sales=DoubleType(),
        avg_order_value=DoubleType(),
        anomaly_count=LongType(),
    ),
    "window_date",
    "window_start",
)
KPI_PANES = Layout("kpi_panes", ROLLING_KPIS.schema, "window_date", "window_start")
QUALITY_PERIODS = Layout(
    "quality_periods",
    build_schema(
        period_start=TimestampType(),
        event_count=LongType(),
        invalid_count=LongType(),
        anomaly_count=LongType(),
        invalid_rate=DoubleType(),
        rate_alert=BooleanType(),
        count_alert=BooleanType(),
    ),
    "period_date",
    "period_start",
)


def start_latest_metrics(
    updates: DataFrame, table: ServingTable, options: StreamOptions
) -> list[StreamingQuery]:
    """Upsert the latest version of each metric group into `table`, even if versions arrive out of order.

    Each batch reads and overwrites only the hourly partitions it affects.
    """
    table.create()

    def write_batch(batch: MicroBatch) -> None:
        table.merge(
            batch.rows,
            lambda stored, incoming: get_latest_metrics(stored.unionByName(incoming)),
        )

    return [start_foreach_batch(updates, "latest_metrics", write_batch, options)]


def start_rolling_kpis(
    facts: DataFrame, tables: Warehouse, options: StreamOptions, drop_late: bool = False
) -> list[StreamingQuery]:
    """Maintain per-currency KPIs over a one-hour window that slides every five minutes.

    The stream aggregates five-minute panes, and the windows are rebuilt from the panes of the affected days.
    State grows by 288 panes per currency per day, unless `drop_late` enables a watermark to evict them.
    """
    panes_table = tables.serving(KPI_PANES)
    kpis_table = tables.serving(ROLLING_KPIS)
    kpis_table.create()
    lookback = ROLLING_STEP - ROLLING_LENGTH

    def get_days(changed: DataFrame, *offsets: timedelta) -> set[str]:
        return get_date_partition_values(
            changed,
            *(utc_date(shift_time("window_start", offset)) for offset in offsets)
        )

    def write_batch(batch: MicroBatch) -> None:
        changed = batch.rows.persist()
        try:
            window_days = get_days(changed, lookback, timedelta())
            next_days = get_days(changed, lookback + DAY, DAY)
            panes_table.merge(
                changed, partial(_upsert_by_key, ["window_start", "currency"])
            )
        finally:
            changed.unpersist()
        windows = merge_panes_into_windows(
            panes_table.read_days(window_days | next_days)
        )
        kpis_table.replace(
            windows.filter(ROLLING_KPIS.day().cast("string").isin(window_days))
        )

    if drop_late:
        facts = facts.withWatermark(
            "event_timestamp", to_interval_string(options.watermark_delay)
        )
    return [
        start_foreach_batch(
            aggregate_kpi_panes(facts), "rolling_kpis", write_batch, options
        )
    ]


def start_quality_alerts(
    messages: DataFrame,
    table: ServingTable,
    options: StreamOptions,
    limits: AlertLimits = LIVE_ALERT_LIMITS,
    period: timedelta = 5 * MINUTE,
    rules: Rules = DEFAULT_RULES,
) -> list[StreamingQuery]:
    """Upsert one row of counts and alert flags per arrival-time period.

    Periods without alerts are also written, so an alert is cleared if later messages bring the rate back down.
    """
    validated_df = validate_and_flag(parse_events(messages, CHECKED_FIELDS), rules)
    period_stats = quality_by_period(validated_df, "kafka_timestamp", period, limits)
    return [
        start_foreach_batch(
            period_stats,
            "quality_alerts",
            _make_upsert_writer(table, ["period_start"]),
            options,
        )
    ]


def _make_upsert_writer(
    table: ServingTable, key: Sequence[str]
) -> Callable[[MicroBatch], None]:
    return lambda batch: table.merge(batch.rows, partial(_upsert_by_key, key))


def _upsert_by_key(
    key: Sequence[str], stored: DataFrame, changed: DataFrame
) -> DataFrame:
    changed_keys = changed.select(F.struct(*key).alias("changed_key"))
    return stored.join(
        changed_keys, F.struct(*key) == F.col("changed_key"), "left_anti"
    ).unionByName(changed)
