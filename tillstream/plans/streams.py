"""Plans that replay stored data through a streaming job and return the job's output."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.insights import explain_stored_anomalies
from tillstream.operators.metrics import get_latest_metrics
from tillstream.operators.monitoring import filter_alerting_periods
from tillstream.operators.quality import FREE_TEXT_FIELDS
from tillstream.operators.repairs import minute_coverage
from tillstream.plans.calendar import REPLAY_CUTS
from tillstream.schemas import (
    LINEAGE_COLUMNS,
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    METRIC_GROUP_KEYS,
    METRIC_UPDATE_SCHEMA,
)
from tillstream.sources.connectors import ExternalWarehouse
from tillstream.sources.topics import FolderTopic
from tillstream.sources.warehouse import INSIGHTS, Warehouse
from tillstream.streaming import serving
from tillstream.streaming.bursts import current_bursts, start_order_bursts
from tillstream.streaming.dedupe import UNIQUE_EVENTS, start_dedupe
from tillstream.streaming.ingest import IngestJob
from tillstream.streaming.insights import start_insights
from tillstream.streaming.recovery import compute_offset_coverage, run_until_crash
from tillstream.streaming.replay import (
    ReplayWorkspace,
    split_at_boundaries,
    split_by_quantiles,
)
from tillstream.streaming.runner import await_all


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on the archived topic and return each message's target table and stored values."""
    replay = ReplayWorkspace.fresh(spark, "ingest")
    IngestJob(Warehouse(spark, data_dir).topic, replay.tables, replay.options).run(
        spark
    )
    return replay.tables.read_loaded().select(
        *MESSAGE_ID_COLUMNS,
        "stored_in",
        "order_id",
        "event_timestamp",
        *FREE_TEXT_FIELDS,
        "currency",
        "quantity",
        "order_amount",
        "anomaly_reason",
        "batch_id",
    )


def stream_ingest_coarse_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job with the coarse rule set and return the stored fact and error rows."""
    replay = ReplayWorkspace.fresh(spark, "coarse-ingest")
    IngestJob(
        Warehouse(spark, data_dir).topic, replay.tables, replay.options, coarse=True
    ).run(spark)
    return replay.tables.read_loaded().select(
        "event_id",
        "order_id",
        "event_timestamp",
        *FREE_TEXT_FIELDS,
        "quantity",
        "order_amount",
        "quality_status",
        "anomaly_reason",
        "is_anomaly",
    )


def stream_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived topic into per-minute metrics and return the latest version of each group."""
    replay = ReplayWorkspace.fresh(spark, "minute-metrics")
    await_all(
        [
            IngestJob(
                Warehouse(spark, data_dir).topic, replay.tables, replay.options
            ).start_metrics(spark)
        ]
    )
    return get_latest_metrics(replay.tables.metrics.read()).drop("batch_id")


def stream_late_data(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = REPLAY_CUTS
) -> DataFrame:
    """Ingest the topic in batches and report, per minute, the late data the watermark dropped from the metrics."""
    replay = ReplayWorkspace.fresh(spark, "late-data")
    replay.run(
        _split_messages_at(spark, data_dir, cuts),
        lambda: _create_ingest_job(replay).start(spark),
    )
    return minute_coverage(replay.tables.facts.read(), replay.tables.metrics.read())


def stream_metric_changelog(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = REPLAY_CUTS
) -> DataFrame:
    """Replay the topic in batches and return the running totals each batch appended to the metric log."""
    replay = ReplayWorkspace.fresh(spark, "changelog")
    batch_ids = replay.run(
        _split_messages_at(spark, data_dir, cuts),
        lambda: [_create_ingest_job(replay).start_metrics(spark)],
    )
    delivery_number = F.array_position(
        F.lit(batch_ids).cast("array<bigint>"), F.col("batch_id")
    ).cast("int")
    changelog_df = replay.tables.metrics.read()
    return changelog_df.select(
        delivery_number.alias("delivery"),
        *METRIC_GROUP_KEYS,
        "order_count",
        "gross_sales",
    )


def stream_restart_resume(
    spark: SparkSession, data_dir: str, cut: datetime = REPLAY_CUTS[0]
) -> DataFrame:
    """Crash the ingest job after the messages before `cut`, restart on the full topic, and return offset coverage."""
    replay = ReplayWorkspace.fresh(spark, "restart")
    before_df, after_df = _split_messages_at(spark, data_dir, [cut])
    replay.deliver(before_df)
    run_until_crash(spark, _create_ingest_job(replay))
    replay.deliver(after_df)
    _create_ingest_job(replay).run(spark)
    return compute_offset_coverage(replay.tables.read_loaded())


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in arrival order and return the deduplicated messages."""
    replay = ReplayWorkspace.fresh(spark, "dedupe")
    deduped_table = replay.tables.log(UNIQUE_EVENTS)
    replay.run(
        _split_messages_evenly(spark, data_dir),
        partial(
            start_dedupe, replay.stream(MESSAGE_SCHEMA), deduped_table, replay.options
        ),
    )
    return deduped_table.read().select(
        *LINEAGE_COLUMNS, "event_id", "order_id", "order_amount"
    )


def stream_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in arrival order into an empty insights table and return its rows."""
    replay = ReplayWorkspace.fresh(spark, "insights")
    insights_table = replay.tables.insights
    start_queries = partial(
        start_insights, replay.stream(MESSAGE_SCHEMA), insights_table, replay.options
    )
    replay.run(_split_messages_evenly(spark, data_dir), start_queries)
    return insights_table.read().select(
        "insight_id", "order_id", "anomaly_reason", "risk_score", "risk_level"
    )


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming data quality check on the topic and return the five-minute windows that trigger alerts."""
    replay = ReplayWorkspace.fresh(spark, "alerts")
    periods_table = replay.tables.serving(serving.QUALITY_PERIODS)
    topic = Warehouse(spark, data_dir).topic
    await_all(
        serving.start_quality_alerts(
            topic.read_stream(spark), periods_table, replay.options
        )
    )
    alerts_df = filter_alerting_periods(periods_table.read()).drop("invalid_rate")
    return alerts_df.withColumnsRenamed(
        {"period_start": "window_start", "event_count": "message_count"}
    )


def stream_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the metric log in batches into a serving table of current totals and return its rows."""
    replay = ReplayWorkspace.fresh(spark, "latest-metrics")
    latest_table = replay.tables.serving(serving.LATEST_METRICS)
    batches = split_by_quantiles(Warehouse(spark, data_dir).metrics.read(), "batch_id")
    replay.run(
        batches,
        partial(
            serving.start_latest_metrics,
            replay.stream(METRIC_UPDATE_SCHEMA),
            latest_table,
            replay.options,
        ),
    )
    return latest_table.read()


def stream_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact stream per currency over one-hour windows that slide every five minutes."""
    replay = ReplayWorkspace.fresh(spark, "rolling-kpis")
    facts_df = replay.options.follow(Warehouse(spark, data_dir).facts, "rolling_kpis")
    await_all(serving.start_rolling_kpis(facts_df, replay.tables, replay.options))
    return replay.tables.serving(serving.ROLLING_KPIS).read()


def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts and return each customer's bursts: three or more orders with gaps of at most ten minutes."""
    replay = ReplayWorkspace.fresh(spark, "bursts")
    facts_df = replay.options.follow(Warehouse(spark, data_dir).facts, "order_bursts")
    await_all(start_order_bursts(facts_df, replay.tables, replay.options))
    return current_bursts(replay.tables)


def external_store_insights(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = REPLAY_CUTS[0],
    connector: str = "orc",
) -> DataFrame:
    """Load the topic via a file connector in two batches, explain anomalies after each, and return the insights."""
    replay = ReplayWorkspace.fresh(spark, "external-store")
    store = ExternalWarehouse(
        spark, connector, table_option="path", table_prefix=f"{replay.tables.folder}/"
    )
    job = IngestJob(FolderTopic(replay.inbox), store, replay.options)
    run_times = []
    for messages_df in _split_messages_at(spark, data_dir, [cut]):
        replay.deliver(messages_df)
        job.run(spark)
        run_times.append(datetime.now(UTC))
        explain_stored_anomalies(store, now=run_times[-1])
    delivery_number = F.array_position(F.lit(run_times), F.col("generated_at")).cast(
        "int"
    )
    return (
        store.log(INSIGHTS)
        .read()
        .select(
            "insight_id",
            "order_id",
            "anomaly_reason",
            delivery_number.alias("delivery"),
        )
    )


def _create_ingest_job(replay: ReplayWorkspace) -> IngestJob:
    return IngestJob(FolderTopic(replay.inbox), replay.tables, replay.options)


def _split_messages_at(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime]
) -> list[DataFrame]:
    return split_at_boundaries(
        Warehouse(spark, data_dir).read_messages(), "kafka_timestamp", cuts
    )


def _split_messages_evenly(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_quantiles(
        Warehouse(spark, data_dir).read_messages(), "kafka_timestamp"
    )
