"""Utilities for starting and monitoring checkpointed streaming queries."""

import logging
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.functions.times import MINUTE, SECOND, to_interval_string
from tillstream.session import session_settings, get_shuffle_partitions
from tillstream.sources.files import join_path
from tillstream.sources.tables import Appendable, LogTable

logger = logging.getLogger(__name__)

_STREAM_SETTINGS = {
    # When multiple stateful operators are allowed, late rows are filtered by a watermark that lags one batch.
    # These queries have only one, so disable this and filter by the watermark from all earlier batches.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # A batch is cached for only seconds; compressing it would cost nearly as much as parsing it again.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
# Unbounded state outgrows the heap, so keep it on disk in RocksDB with changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.5
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Each query keeps its checkpoint in a subfolder of `checkpoint_dir`. If `trigger_interval` is None, the job
    processes all available data and stops. `state_partitions` is fixed when a checkpoint is created and
    defaults to the session's shuffle partition count, or to its core count.
    """

    checkpoint_dir: str
    trigger_interval: timedelta | None = 15 * SECOND
    watermark_delay: timedelta = 10 * MINUTE
    state_partitions: int | None = None

    def follow(self, table: LogTable, query_name: str) -> DataFrame:
        """Read `table` as a streaming source for this job's query `query_name`."""
        return table.read_stream(
            join_path(self.checkpoint_dir, f"{query_name}_bookmark")
        )


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. `load_id` is stable across replays and differs between checkpoints."""

    rows: DataFrame
    batch_id: int
    load_id: str

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add a `batch_id` column to a DataFrame derived from this batch."""
        return df.withColumn("batch_id", F.lit(self.batch_id).cast("long"))

    def append_to(self, table: Appendable, df: DataFrame) -> None:
        """Idempotently append rows derived from this batch. A replayed batch is still evaluated to update state."""
        if table.has_load(self.load_id):
            self.rows.write.format("noop").mode("append").save()
        else:
            table.append(df, self.load_id)


def start_foreach_batch(
    df: DataFrame,
    name: str,
    write_fn: Callable[[MicroBatch], None],
    options: StreamOptions,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to `write_fn`, which must be idempotent."""
    query_id: Future[str] = Future()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_fn(MicroBatch(batch_df, batch_id, f"{query_id.result()}-{batch_id}"))

    query = start_writer(
        df.sparkSession,
        df.writeStream.foreachBatch(write_batch),
        name,
        options,
        large_state,
    )
    query_id.set_result(query.id)
    return query


def start_writer(
    spark: SparkSession,
    writer: DataStreamWriter,
    name: str,
    options: StreamOptions,
    large_state: bool = False,
) -> StreamingQuery:
    """Start `writer` in update mode, using the trigger from `options` and the checkpoint subfolder `name`."""
    settings = dict(_STREAM_SETTINGS)
    if options.trigger_interval is None:
        writer = writer.trigger(availableNow=True)
        # A final no-data batch would emit nothing in update mode; the next run evicts the expired state.
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    else:
        writer = writer.trigger(
            processingTime=to_interval_string(options.trigger_interval)
        )
    settings["spark.sql.shuffle.partitions"] = str(
        options.state_partitions or get_shuffle_partitions(spark)
    )
    if large_state:
        settings |= {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
        }
    writer = writer.outputMode("update").option(
        "checkpointLocation", join_path(options.checkpoint_dir, name)
    )
    # A query snapshots the session config when it starts.
    with _START_LOCK, session_settings(spark, settings):
        query = writer.start()
    logger.info("started %s as query %s", name, query.id)
    return query


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and raise the error."""
    last_logged_batch_ids: dict[str, int] = {}
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            if logger.isEnabledFor(logging.INFO):
                _log_new_batches(queries, last_logged_batch_ids)
    finally:
        for query in queries:
            query.stop()


def _log_new_batches(
    queries: Sequence[StreamingQuery], last_logged_batch_ids: dict[str, int]
) -> None:
    for query in queries:
        progress = query.lastProgress
        if (
            progress
            and progress.numInputRows
            and last_logged_batch_ids.get(query.id) != progress.batchId
        ):
            last_logged_batch_ids[query.id] = progress.batchId
            logger.info(
                "query %s, batch %d: %d rows, arriving at %.0f/s and processed at %.0f/s",
                query.id,
                progress.batchId,
                progress.numInputRows,
                progress.inputRowsPerSecond,
                progress.processedRowsPerSecond,
            )
