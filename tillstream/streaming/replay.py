"""Utilities for replaying stored rows through a streaming job, one batch at a time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.sources.files import join_path, stream_files
from tillstream.sources.warehouse import Warehouse
from tillstream.sources.workspace import create_scratch_folder
from tillstream.streaming.runner import StreamOptions, await_all

_QUANTILE_ACCURACY = 100
_ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class ReplayWorkspace:
    """A folder holding the input files, checkpoints and output tables of one replay."""

    spark: SparkSession
    folder: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Self:
        """Create a temporary replay workspace that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, label))

    @property
    def inbox(self) -> str:
        """The input folder of the file stream."""
        return join_path(self.folder, "inbox")

    @property
    def options(self) -> StreamOptions:
        """Options that make a job process all available data as one batch and then stop."""
        return StreamOptions(
            join_path(self.folder, "checkpoints"), trigger_interval=None
        )

    @property
    def tables(self) -> Warehouse:
        """The output tables."""
        return Warehouse(self.spark, join_path(self.folder, "tables"))

    def stream(self, schema: StructType) -> DataFrame:
        """Read the input folder as a stream."""
        return stream_files(self.spark, self.inbox, schema)

    def deliver(self, df: DataFrame) -> None:
        """Append `df` to the input folder, in files small enough to spread the read across all cores."""
        df.write.mode("append").option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
            self.inbox
        )

    def run(
        self,
        batches: Sequence[DataFrame],
        start_job: Callable[[], list[StreamingQuery]],
    ) -> list[int | None]:
        """Write each batch to the input folder, then call `start_job` and wait for its queries to finish.

        The job restarts from its checkpoints for every batch, so it never sees a partial write. Returns, for each
        input batch, the id of the micro-batch in which the job's last query read it, or None if it read no rows.
        """
        batch_ids = []
        for batch_df in batches:
            self.deliver(batch_df)
            queries = start_job()
            await_all(queries)
            nonempty_batch_ids = [
                progress.batchId
                for progress in queries[-1].recentProgress
                if progress.numInputRows
            ]
            batch_ids.append(max(nonempty_batch_ids, default=None))
        return batch_ids


def split_at_boundaries(
    df: DataFrame, column: str, boundaries: Sequence[datetime | int]
) -> list[DataFrame]:
    """Split `df` into `[start, end)` ranges of a non-null column. The first and last ranges are open-ended."""
    splits = []
    for start, end in pairwise([None, *boundaries, None]):
        split_df = df if start is None else df.filter(F.col(column) >= start)
        splits.append(split_df if end is None else split_df.filter(F.col(column) < end))
    return splits


def split_by_quantiles(
    df: DataFrame, column: str, num_splits: int = 3
) -> list[DataFrame]:
    """Split `df` by a non-null column into consecutive ranges with similar row counts. Ties stay together."""
    quantiles = [index / num_splits for index in range(1, num_splits)]
    boundaries = df.agg(
        F.percentile_approx(column, quantiles, _QUANTILE_ACCURACY)
    ).first()[0]
    return split_at_boundaries(df, column, sorted(set(boundaries or ())))
