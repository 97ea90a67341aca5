"""Crash recovery testing: fail the ingest job between write and commit, then reconcile the stored offsets."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.tables import Appendable, Layout
from tillstream.sources.warehouse import ERRORS, FACTS, Warehouse
from tillstream.streaming.ingest import IngestJob


class DrillInterruption(Exception):
    """Raised to simulate a crash during a recovery test."""


def run_until_crash(spark: SparkSession, job: IngestJob) -> None:
    """Let each query write all available data, then fail it before the last batch is committed to its checkpoint.

    The job's sink must be a `Warehouse` loaded only from the job's source, which must be a `FolderTopic`.
    """
    queries = replace(
        job, sink=_CrashingSink(job.sink, job.source.read(spark).count())
    ).start(spark)
    try:
        for query in queries:
            try:
                query.awaitTermination()
            except StreamingQueryException as exc:
                if DrillInterruption.__name__ not in str(exc):
                    raise
    finally:
        for query in queries:
            query.stop()


def compute_offset_coverage(stored_events: DataFrame) -> DataFrame:
    """Return row count, distinct offsets and offset range per table and partition. Equal counts mean no duplicates."""
    return stored_events.groupBy("stored_in", "topic", "kafka_partition").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("kafka_offset").alias("distinct_offsets"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )


@dataclass(frozen=True)
class _CrashingTable:
    table: Appendable
    is_last_load: Callable[[], bool]

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        self.table.append(df, load_id)
        if self.is_last_load():
            raise DrillInterruption(f"crashing on purpose after load {load_id}")

    def has_load(self, load_id: str) -> bool:
        return self.table.has_load(load_id)


@dataclass(frozen=True)
class _CrashingSink:
    tables: Warehouse
    message_count: int

    def log(self, layout: Layout) -> Appendable:
        # Each batch writes facts before errors, and the metrics query processes a backlog as a single batch.
        def is_last_load() -> bool:
            return (
                layout != ERRORS
                or self.tables.read_loaded().count() >= self.message_count
            )

        table = self.tables.log(layout)
        return table if layout == FACTS else _CrashingTable(table, is_last_load)
