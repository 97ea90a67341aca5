"""Streaming event deduplication, so that producer retries do not double-count sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.operators.grouping import get_min_row_per_key, union_by_name
from tillstream.operators.messages import parse_events
from tillstream.schemas import (
    LINEAGE_COLUMNS,
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    SALE_EVENT_SCHEMA,
)
from tillstream.sources.tables import Layout, LogTable
from tillstream.streaming.runner import MicroBatch, StreamOptions, start_foreach_batch

UNIQUE_EVENTS = Layout(
    "unique_events",
    StructType(
        [*(MESSAGE_SCHEMA[name] for name in LINEAGE_COLUMNS), *SALE_EVENT_SCHEMA]
    ),
    "arrival_date",
    "kafka_timestamp",
)


def start_dedupe(
    messages: DataFrame, kept: LogTable, options: StreamOptions
) -> list[StreamingQuery]:
    """Append the first message received for each event id to `kept`, along with all messages without an id.

    State never expires, so duplicates are dropped however late they arrive. Both steps use aggregations because
    `dropDuplicates` would keep an arbitrary row within a batch and shuffle all duplicates of an id to one task.
    """

    def write_batch(batch: MicroBatch) -> None:
        batch.append_to(kept, _keep_first_arrivals(batch.rows))

    marked_df = union_by_name(
        [
            parse_events(messages),
            _find_previously_seen_ids(parse_events(messages, ["event_id"])),
        ]
    )
    return [
        start_foreach_batch(marked_df, "dedupe", write_batch, options, large_state=True)
    ]


def _find_previously_seen_ids(events: DataFrame) -> DataFrame:
    """Emit a marker row for each id in the batch that was seen in an earlier one. State is two timestamps per id."""
    return (
        events.filter(F.col("event_id").isNotNull())
        .withColumn("batch_clock", F.current_timestamp())
        .groupBy("event_id")
        .agg((F.min("batch_clock") < F.max("batch_clock")).alias("is_known"))
        .filter("is_known")
    )


def _keep_first_arrivals(marked_df: DataFrame) -> DataFrame:
    """Keep the earliest row per id. Known ids are dropped because their marker's null timestamp sorts first."""
    fallback_key = F.when(F.col("event_id").isNull(), F.struct(*MESSAGE_ID_COLUMNS))
    keyed_df = marked_df.withColumn("message_without_id", fallback_key)
    first_df = get_min_row_per_key(
        keyed_df,
        ["event_id", "message_without_id"],
        ["kafka_timestamp", *MESSAGE_ID_COLUMNS],
    )
    return first_df.filter(F.col("is_known").isNull())
