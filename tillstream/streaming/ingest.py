"""The main ingestion job, which loads the fact, error and minute-metric tables from the message stream."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import TimestampLike, shift_time
from tillstream.operators.messages import parse_events
from tillstream.operators.metrics import METRIC_FIELDS, compute_minute_metrics
from tillstream.operators.quality import (
    filter_invalid_events,
    judge_events,
    judge_events_coarsely,
    filter_valid_events,
)
from tillstream.rules import DEFAULT_RULES, Rules
from tillstream.schemas import LINEAGE_COLUMNS
from tillstream.sources.tables import Appendable, Layout
from tillstream.sources.warehouse import ERRORS, FACTS, METRICS
from tillstream.streaming.runner import (
    MicroBatch,
    StreamOptions,
    await_all,
    start_foreach_batch,
    start_writer,
)

# The console sink has no "show all rows" option, so use the largest limit it accepts.
_ALL_ROWS = (1 << 31) - 1


class Source(Protocol):
    """A message source: a `KafkaTopic` or a `FolderTopic`."""

    def read_stream(
        self, spark: SparkSession, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream the messages, splitting any backlog into batches of about `max_batch_bytes` if set."""


class Sink(Protocol):
    """A destination for tables: a Parquet `Warehouse` or a connector-backed `ExternalWarehouse`."""

    def log(self, layout: Layout) -> Appendable:
        """Return the append-only table for `layout`."""


@dataclass(frozen=True)
class IngestJob:
    """Parse, clean, validate and flag messages from `source`, and write facts, errors and metrics to `sink`.

    Without a sink, the job runs as a preview and only prints the metrics. `coarse` selects the lightweight rules.
    Events timestamped more than `max_clock_lead` (if set) after their arrival are excluded from the metrics, so
    one producer's clock skew cannot close windows for everyone. They are still written to the fact table.

    With `max_batch_bytes`, a backlog of facts and errors is split into separately committed batches. This
    affects only their `batch_id` and `ingestion_timestamp`. The metrics query always has its own batch ids.
    """

    source: Source
    sink: Sink | None
    options: StreamOptions
    rules: Rules = DEFAULT_RULES
    coarse: bool = False
    max_clock_lead: timedelta | None = None
    max_batch_bytes: int | None = None

    def run(self, spark: SparkSession) -> None:
        """Run until all queries terminate or a sink fails."""
        await_all(self.start(spark))

    def start(self, spark: SparkSession) -> list[StreamingQuery]:
        """Start all of the job's queries. If one fails to start, stop any that are already running."""
        queries = [] if self.sink is None else [self.start_events(spark)]
        try:
            return [*queries, self.start_metrics(spark)]
        except Exception:
            for query in queries:
                query.stop()
            raise

    def start_events(self, spark: SparkSession) -> StreamingQuery:
        """Start the query for facts and errors. It has no watermark, so late events are never dropped."""
        # The batch timestamp is checkpointed, so a replayed batch gets the same ingestion time.
        messages = self.source.read_stream(spark, self.max_batch_bytes).withColumn(
            "batch_clock", F.current_timestamp()
        )
        return start_foreach_batch(messages, "events", self._store_events, self.options)

    def start_metrics(self, spark: SparkSession) -> StreamingQuery:
        """Start the query that emits a group's running totals whenever they change.

        A one-minute window closes once the watermark, driven by valid events, passes its end. A backlog is read
        as one batch, so none of it is late. Versions are ordered by batch id, which resets with a new checkpoint,
        so a metric log must only be written from one checkpoint.
        """
        messages = self.source.read_stream(spark)
        events = parse_events(
            messages.withColumnRenamed("kafka_timestamp", "arrival"),
            METRIC_FIELDS,
            ["arrival"],
        )
        valid_df = filter_valid_events(self._judge(events))
        if self.max_clock_lead is not None:
            valid_df = valid_df.filter(
                F.col("event_timestamp") <= shift_time("arrival", self.max_clock_lead)
            )
        metrics = compute_minute_metrics(
            valid_df, watermark_delay=self.options.watermark_delay
        )
        if self.sink is None:
            console_writer = metrics.writeStream.format("console").options(
                truncate=False, numRows=_ALL_ROWS
            )
            return start_writer(spark, console_writer, "preview", self.options)
        return start_foreach_batch(
            metrics, "metrics", self._store_metrics, self.options
        )

    def _judge(self, events: DataFrame, now: TimestampLike = None) -> DataFrame:
        return (judge_events_coarsely if self.coarse else judge_events)(
            events, self.rules, now
        )

    def _store_events(self, batch: MicroBatch) -> None:
        events = parse_events(batch.rows, keep=(*LINEAGE_COLUMNS, "batch_clock"))
        write_validated_events(
            batch.stamp(self._judge(events, F.col("batch_clock"))),
            self.sink,
            batch.load_id,
        )

    def _store_metrics(self, batch: MicroBatch) -> None:
        batch.append_to(self.sink.log(METRICS), batch.stamp(batch.rows))


def write_validated_events(validated_df: DataFrame, sink: Sink, load_id: str) -> None:
    """Append valid events to facts, then invalid ones to errors, caching the input to avoid recomputation."""
    validated_df.persist()
    try:
        sink.log(FACTS).append(filter_valid_events(validated_df), load_id)
        sink.log(ERRORS).append(filter_invalid_events(validated_df), load_id)
    finally:
        validated_df.unpersist()
