"""Plans for ingestion monitoring and data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.times import HOUR
from tillstream.operators import audits, monitoring
from tillstream.operators.grouping import union_by_name
from tillstream.operators.quality import judge_events
from tillstream.rules import HOURLY_ALERT_LIMITS, AlertLimits
from tillstream.sources.warehouse import ERRORS, FACTS, INSIGHTS, METRICS, Warehouse

# The timestamp column used to measure the freshness of each curated table.
_FRESHNESS_COLUMNS = (
    (FACTS, "ingestion_timestamp"),
    (ERRORS, "ingestion_timestamp"),
    (METRICS, "window_end"),
    (INSIGHTS, "generated_at"),
)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest timestamp of each curated table."""
    warehouse = Warehouse(spark, data_dir)
    return union_by_name(
        monitoring.table_count(layout.name, warehouse.log(layout).read(), column)
        for layout, column in _FRESHNESS_COLUMNS
    )


def rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of rows inserted per micro-batch and the growth of each table."""
    warehouse = Warehouse(spark, data_dir)
    return monitoring.rows_per_batch(
        {
            layout.name: warehouse.log(layout).read()
            for layout in (FACTS, ERRORS, METRICS)
        }
    )


def quality_alerts(
    spark: SparkSession, data_dir: str, limits: AlertLimits = HOURLY_ALERT_LIMITS
) -> DataFrame:
    """Return the hours in which the invalid rate or anomaly count of the raw events exceeded its alert threshold."""
    checked_events = judge_events(Warehouse(spark, data_dir).read_events())
    hourly_quality = monitoring.quality_by_period(
        checked_events, "event_timestamp", HOUR, limits
    )
    return monitoring.filter_alerting_periods(hourly_quality).withColumnRenamed(
        "period_start", "hour_start"
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's messages per second, bytes and partition skew for each minute."""
    return monitoring.topic_throughput(Warehouse(spark, data_dir).read_messages())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag, in messages, per partition and minute."""
    warehouse = Warehouse(spark, data_dir)
    return monitoring.consumer_lag(warehouse.facts.read(), warehouse.errors.read())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from both the fact and error tables."""
    warehouse = Warehouse(spark, data_dir)
    return monitoring.offset_gaps(warehouse.facts.read(), warehouse.errors.read())


def late_arrivals_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving events and clock skew by source system."""
    return audits.late_arrivals_by_source(Warehouse(spark, data_dir).facts.read())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown keys, missing keys and type changes hidden by the fixed schema, and when they appeared."""
    return audits.payload_schema_drift(Warehouse(spark, data_dir).read_messages())


def failed_rules_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality rule failures by source system, and how often each rule was the only one to fail."""
    return audits.failed_rules_by_source(Warehouse(spark, data_dir).errors.read())


def unenforced_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the fact table for violations of rules that are declared but not enforced."""
    return audits.unenforced_rule_audit(Warehouse(spark, data_dir).facts.read())


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event ids, classified as harmless resends or conflicting versions."""
    return audits.duplicate_event_report(Warehouse(spark, data_dir).read_events())
