"""Plans over raw events and messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import quality
from tillstream.operators.messages import serialize_events, parse_events
from tillstream.operators.metrics import compute_minute_metrics
from tillstream.sources.topics import FolderTopic
from tillstream.sources.warehouse import Warehouse
from tillstream.sources.workspace import create_scratch_folder


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived topic into typed events with lineage columns. Malformed payloads produce nulls."""
    return parse_events(Warehouse(spark, data_dir).read_messages())


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw events, cleaned, with their check results, quality status and anomaly reason."""
    return _read_validated_events(spark, data_dir).select(
        "event_id",
        "order_id",
        "event_timestamp",
        *quality.FREE_TEXT_FIELDS,
        "currency",
        "computed_order_amount",
        *quality.QUALITY_CHECKS.values(),
        "quality_status",
        "anomaly_reason",
        "is_anomaly",
    )


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events that pass validation, cleaned and with anomaly flags."""
    return quality.filter_valid_events(_read_validated_events(spark, data_dir))


def invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events that ingestion would quarantine, with the checks they fail."""
    return quality.filter_invalid_events(_read_validated_events(spark, data_dir))


def rebuild_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all minute metrics from raw events, including late events, with exact distinct customer counts."""
    return compute_minute_metrics(valid_events(spark, data_dir), exact_customers=True)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw events to a new file-backed topic and return the messages as a consumer reads them."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    topic.publish(serialize_events(Warehouse(spark, data_dir).read_events()))
    payload = F.col("message_value").cast("string")
    fields = (
        "event_id",
        "event_time",
        "customer_email",
        "category",
        "quantity",
        "order_amount",
        "is_test_event",
    )
    return parse_events(
        topic.read(spark), fields, keep=["message_key", "message_value"]
    ).select(
        F.col("message_key").cast("string"),
        payload,
        F.size(F.json_object_keys(payload)).alias("key_count"),
        *fields,
    )


def append_keyed_topic(
    spark: SparkSession, data_dir: str, partitions: int = FolderTopic.partitions
) -> DataFrame:
    """Publish web orders and then all others to one topic, and return each message's partition and offset."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"), partitions=partitions)
    events = Warehouse(spark, data_dir).read_events()
    is_web = F.col("sales_channel").eqNullSafe("web")
    topic.publish(serialize_events(events.filter(is_web)))
    second_run_start_offset = F.lit(topic.next_offsets(spark))[F.col("kafka_partition")]
    topic.publish(serialize_events(events.filter(~is_web)))
    return parse_events(
        topic.read(spark),
        ["event_id"],
        ["kafka_partition", "kafka_offset", "message_key"],
    ).select(
        F.when(F.col("kafka_offset") < second_run_start_offset, 1)
        .otherwise(2)
        .alias("publish_run"),
        "kafka_partition",
        "kafka_offset",
        F.col("message_key").cast("string"),
        "event_id",
    )


def _read_validated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.judge_events(Warehouse(spark, data_dir).read_events()).drop(
        "ingestion_timestamp"
    )
