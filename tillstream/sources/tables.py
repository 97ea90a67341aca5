"""Plain Parquet tables partitioned by UTC date, with crash-safe, idempotent writes.

Data is written to a hidden staging directory in the table and then moved into place, so each data file appears
exactly once, fully written and under its final name.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from tillstream.functions.text import text_or_default
from tillstream.functions.times import utc_date, utc_hour_of_day
from tillstream.session import get_shuffle_partitions
from tillstream.sources.files import (
    glob_relative_paths,
    join_path,
    make_folder,
    move_path,
    path_exists,
    remove_owned_folder,
    stream_files,
)
from tillstream.sources.swaps import (
    ARCHIVE,
    UNDER_WAY,
    PartitionSwapManager,
    next_swap_number,
)

LOAD_COLUMN = "load_id"
HOUR_COLUMN = "utc_hour"
NULL_DAY = "__HIVE_DEFAULT_PARTITION__"

# Without adaptive query execution (e.g. in stateful streams), tasks are not sized to the data and are often tiny.
_UNSIZED_TASKS_PER_FILE = 8
_STAGING = "_staging"
_STAGED_MARK = "_written"
_RECEIPTS = "_completed_loads"
_REWRITE = "rewrite."


@dataclass(frozen=True)
class Layout:
    """A table's schema and partitioning. The partition column `day_column` is the UTC date of `time_column`.

    If `hourly` is set, a serving table is also partitioned by hour within each day.
    """

    name: str
    schema: StructType
    day_column: str
    time_column: str
    hourly: bool = False

    def day(self) -> Column:
        """Return the partition date expression. If the schema includes the date column, it is also `time_column`."""
        return (
            F.col(self.day_column)
            if self.time_column == self.day_column
            else utc_date(self.time_column)
        )


class Appendable(Protocol):
    """A table that supports appends."""

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append `rows` under `load_id`, unless that load is already committed."""

    def has_load(self, load_id: str) -> bool:
        """Return whether the load is known to be committed."""


class Table(Appendable, Protocol):
    """A table that supports appends and reads."""

    def create(self) -> None:
        """Initialize the table so it can be read before the first write."""

    def read(self) -> DataFrame:
        """Read the table."""


def get_date_partition_values(rows: DataFrame, *days: Column) -> set[str]:
    """Return the distinct values of the given date columns, formatted as partition values."""
    partition_values = F.explode(
        F.array(*(text_or_default(day, NULL_DAY) for day in days))
    )
    return {value for (value,) in rows.select(partition_values).distinct().collect()}


def is_before(partition_value: str, day: date) -> bool:
    """Return whether a partition date is non-null and before `day`.

    Dates are compared as strings, except for years after 9999, which have a leading plus sign.
    """
    return (
        partition_value != NULL_DAY
        and not partition_value.startswith("+")
        and partition_value < day.isoformat()
    )


@dataclass(frozen=True)
class _DatePartitionedTable:
    spark: SparkSession
    path: str
    layout: Layout

    @property
    def subfolders(self) -> list[StructField]:
        """The partition columns nested under the date partition."""
        return []

    @property
    def columns(self) -> list[str]:
        """The columns exposed to readers."""
        return self.layout.schema.fieldNames()

    @property
    def folder_columns(self) -> list[str]:
        """The partition columns, outermost first."""
        return [self.layout.day_column, *(column.name for column in self.subfolders)]

    @property
    def stored_schema(self) -> StructType:
        """The data columns followed by the partition columns."""
        data_fields = [
            column
            for column in self.layout.schema
            if column.name != self.layout.day_column
        ]
        return StructType(
            [
                *data_fields,
                StructField(self.layout.day_column, DateType()),
                *self.subfolders,
            ]
        )

    @property
    def swaps(self) -> PartitionSwapManager:
        """The partition swap manager for this table."""
        return PartitionSwapManager(
            self.spark, self.path, "/".join(f"{name}=*" for name in self.folder_columns)
        )

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return path_exists(self.spark, self.path)

    def create(self) -> None:
        """Initialize the table so it can be read before the first write. No-op if it already exists."""
        make_folder(self.spark, self.path)

    def day_folder(self, partition_value: str) -> str:
        """Return the directory name for a date partition."""
        return f"{self.layout.day_column}={partition_value}"

    def stored_days(self) -> set[str]:
        """Return the values of the existing date partitions."""
        return {
            name.partition("=")[2]
            for name in glob_relative_paths(self.spark, self.path, self.day_folder("*"))
        }

    def read(self, since: date | None = None) -> DataFrame:
        """Read the table, pruning partitions before `since` without listing their files. No row filter is applied.

        Unpartitioned Parquet files, such as an export, are read in full.
        """
        if since is None or not (days := self.stored_days()):
            return self._with_displaced(self._read_paths(self.path))
        return self._with_displaced(
            self._read_folders(
                self.day_folder(day) for day in days if _is_on_or_after(day, since)
            )
        )

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the given date partitions (see `get_date_partition_values`) without listing any others."""
        partitions = [self.day_folder(day) for day in days]
        return self._with_displaced(
            self._read_folders(filter(self._has_folder, partitions)), partitions
        )

    def _has_folder(self, partition: str) -> bool:
        return path_exists(self.spark, join_path(self.path, partition))

    def _read_folders(self, partitions: Iterable[str]) -> DataFrame:
        paths = [join_path(self.path, partition) for partition in partitions]
        return (
            self._read_paths(*paths, basePath=self.path)
            if paths
            else self._read_paths()
        )

    def _read_paths(self, *paths: str, **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.stored_schema).options(**options)
        return reader.parquet(*paths).selectExpr(*self.columns)

    def _with_displaced(
        self, rows: DataFrame, date_partitions: Collection[str] | None = None
    ) -> DataFrame:
        paths_by_base: dict[str, list[str]] = {}
        for name, path in self.swaps.displaced():
            if date_partitions is None or name.partition("/")[0] in date_partitions:
                paths_by_base.setdefault(path.removesuffix(name), []).append(path)
        for base_path, paths in paths_by_base.items():
            rows = rows.union(self._read_paths(*paths, basePath=base_path))
        return rows

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*self.columns).withColumn(
            self.layout.day_column, self.layout.day()
        )

    def _stage(
        self, rows: DataFrame, partition_columns: Sequence[str], prefix: str
    ) -> str:
        staging_dir = join_path(self.path, _STAGING, f"{prefix}.{uuid.uuid4().hex}")
        rows.write.partitionBy(*partition_columns).parquet(staging_dir)
        return staging_dir


@dataclass(frozen=True)
class LogTable(_DatePartitionedTable):
    """A table that appends each load to its own subpartitions under the date partitions.

    Committed loads are skipped on retry and interrupted loads resume from their staged files, so neither the table
    nor downstream streams see duplicates. Concurrent appends are supported. If `catalog_name` is set, that catalog
    table's partitions are kept in sync.
    """

    catalog_name: str | None = None

    @property
    def subfolders(self) -> list[StructField]:
        """The load ID partition column."""
        return [StructField(LOAD_COLUMN, StringType())]

    def read_stream(self, bookmark_dir: str) -> DataFrame:
        """Stream existing and future rows exactly once. `bookmark_dir` is a directory in the stream's checkpoint.

        Partitions rewritten after the stream first starts are not reprocessed. Loads that were still unread at the
        time of the rewrite are read from the archive.
        """
        if not glob_relative_paths(self.spark, bookmark_dir, "*"):
            rewrites = glob_relative_paths(
                self.spark,
                self.path,
                f"{self.day_folder('*')}/{LOAD_COLUMN}={_REWRITE}*",
            )
            baseline_swap = max(
                (int(name.rpartition(_REWRITE)[2]) for name in rewrites), default=0
            )
            make_folder(self.spark, join_path(bookmark_dir, str(baseline_swap)))
        baseline_swap = int(glob_relative_paths(self.spark, bookmark_dir, "*")[0])

        def is_after_baseline(pattern: str) -> Column:
            return (
                F.regexp_extract("_metadata.file_path", pattern, 1).try_cast("long")
                > baseline_swap
            )

        is_later_rewrite = is_after_baseline(rf"/{LOAD_COLUMN}={_REWRITE}(\d+)/")
        was_replaced_earlier = ~is_after_baseline(
            rf"/(?:{ARCHIVE}|{UNDER_WAY})/(\d+)/old/"
        )
        moved_patterns = [f"{swap_root}/*/old" for swap_root in (UNDER_WAY, ARCHIVE)]
        rows = stream_files(
            self.spark, self.path, self.layout.schema, moved_to=moved_patterns
        )
        return rows.filter(
            ~F.ifnull(is_later_rewrite | was_replaced_earlier, F.lit(False))
        ).selectExpr(*self.columns)

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append `rows` as a new load. Skip the write if `load_id` is given and already committed."""
        if load_id is None:
            self._store_load(rows, uuid.uuid4().hex)
        elif not self.has_load(load_id):
            self._store_load(rows, load_id)

    def has_load(self, load_id: str) -> bool:
        """Return whether the load was committed, even if its partitions have since been rewritten."""
        return path_exists(self.spark, self._receipt(load_id))

    def fill(self, rows: DataFrame) -> None:
        """Write `rows` to an empty table. Raise `FileExistsError` if the table already contains data."""
        if glob_relative_paths(self.spark, self.path, "[!_.]*"):
            raise FileExistsError(
                f"{self.path} already holds rows; choose a new target"
            )
        self.append(rows)

    def rewrite_days(
        self,
        days: Collection[str],
        transform_fn: Callable[[DataFrame], DataFrame],
        resize: bool = True,
    ) -> None:
        """Rewrite the given date partitions by applying `transform_fn`. Concurrently appended loads are preserved.

        Each date is swapped atomically. If `resize` is False, the transformed data's partitioning determines the
        output files.
        """
        self.swaps.recover()
        loads_by_day = {
            day: glob_relative_paths(
                self.spark, self.path, f"{self.day_folder(day)}/{LOAD_COLUMN}=*"
            )
            for day in days
        }
        if not loads_by_day:
            return
        if not all(loads_by_day.values()):
            raise ValueError(
                f"{self.path} is not filed by day and load, so it cannot be changed in place"
            )
        rows = self._with_day(
            transform_fn(
                self._read_folders(
                    name for names in loads_by_day.values() for name in names
                )
            )
        )
        partition_columns = [self.layout.day_column]
        staging_dir = self._stage(
            _rebalance_for_write(rows, partition_columns) if resize else rows,
            partition_columns,
            "rewrite",
        )
        for day, old_partitions in loads_by_day.items():
            swap_number = next_swap_number()
            date_partition = self.day_folder(day)
            new_partition = f"{date_partition}/{LOAD_COLUMN}={_REWRITE}{swap_number}"
            make_folder(self.spark, join_path(staging_dir, date_partition))
            self.swaps.exchange(
                swap_number,
                old_partitions,
                join_path(staging_dir, date_partition),
                new_partition,
            )
            self._alter_catalog("ADD IF NOT EXISTS", " ", [new_partition])
            self._alter_catalog("DROP IF EXISTS", ", ", old_partitions)
        remove_owned_folder(self.spark, staging_dir)

    def _receipt(self, load_id: str) -> str:
        if not re.fullmatch(r"[\w-]+", load_id, re.ASCII):
            raise ValueError(
                f"{load_id!r} cannot name a folder; use letters, digits, _ and -"
            )
        return join_path(self.path, _RECEIPTS, load_id)

    def _store_load(self, rows: DataFrame, load_id: str) -> None:
        existing_markers = glob_relative_paths(
            self.spark, self.path, f"{_STAGING}/{load_id}.*/{_STAGED_MARK}"
        )
        if existing_markers:
            staging_dir = join_path(self.path, existing_markers[0].rpartition("/")[0])
            # A stateful stream must still execute the micro-batch to update its state store.
            rows.write.format("noop").mode("append").save()
        else:
            partition_columns = [self.layout.day_column]
            staging_dir = self._stage(
                _rebalance_for_write(self._with_day(rows), partition_columns),
                partition_columns,
                load_id,
            )
            make_folder(self.spark, join_path(staging_dir, _STAGED_MARK))

        load_partition = f"{LOAD_COLUMN}={load_id}"
        for date_partition in glob_relative_paths(
            self.spark, staging_dir, self.day_folder("*")
        ):
            move_path(
                self.spark,
                join_path(staging_dir, date_partition),
                join_path(self.path, date_partition, load_partition),
            )
        if self.catalog_name:
            self._alter_catalog(
                "ADD IF NOT EXISTS",
                " ",
                glob_relative_paths(self.spark, self.path, f"*/{load_partition}"),
            )
        make_folder(self.spark, self._receipt(load_id))
        if not existing_markers:
            remove_owned_folder(self.spark, staging_dir)

    def _alter_catalog(
        self, action: str, separator: str, partitions: Sequence[str]
    ) -> None:
        if self.catalog_name and partitions:
            quoted_paths = (
                re.sub(r"=([^/]*)", r" = '\1'", name).replace(f"'{NULL_DAY}'", "NULL")
                for name in partitions
            )
            partition_specs = separator.join(
                f"PARTITION ({path.replace('/', ', ')})" for path in quoted_paths
            )
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name} {action} {partition_specs}"
            )


@dataclass(frozen=True)
class ServingTable(_DatePartitionedTable):
    """A current-state table, updated by a single writer one daily or hourly partition at a time."""

    _own_folders: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @property
    def subfolders(self) -> list[StructField]:
        """The hour partition column, if the table is hourly."""
        return [StructField(HOUR_COLUMN, IntegerType())] if self.layout.hourly else []

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by `updates_df` with `merge_fn(their existing rows, updates_df)`.

        Other partitions are not listed, read or written. `updates_df` must include the table's time column.
        """
        self.create()
        self.swaps.recover()
        updates_df.persist()
        try:
            path_parts = (
                F.concat(F.lit(f"{name}="), text_or_default(value, NULL_DAY))
                for name, value in self._places().items()
            )
            affected_partitions = [
                name
                for (name,) in updates_df.select(F.concat_ws("/", *path_parts))
                .distinct()
                .collect()
            ]
            if affected_partitions:
                existing_partitions = list(
                    filter(self._has_folder, affected_partitions)
                )
                self.replace(
                    merge_fn(self._read_folders(existing_partitions), updates_df),
                    existing_partitions,
                )
        finally:
            updates_df.unpersist()

    def replace(self, rows: DataFrame, partitions_to_clear: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in `rows`, and truncate any `partitions_to_clear` that receive no rows."""
        self.swaps.recover()
        output_df = rows.selectExpr(*self.columns).withColumns(self._places())
        staging_dir = self._stage(
            _repartition_with_salt(output_df, self.folder_columns),
            self.folder_columns,
            "change",
        )
        for name in partitions_to_clear:
            make_folder(self.spark, join_path(staging_dir, name))
        for name in glob_relative_paths(self.spark, staging_dir, self.swaps.pattern):
            if self._has_folder(name):
                self.swaps.exchange(
                    next_swap_number(),
                    [name],
                    join_path(staging_dir, name),
                    name,
                    keep_old=name not in self._own_folders,
                )
            else:
                move_path(
                    self.spark, join_path(staging_dir, name), join_path(self.path, name)
                )
            self._own_folders.add(name)
        remove_owned_folder(self.spark, staging_dir)

    def _places(self) -> dict[str, Column]:
        hour_partition = (
            {HOUR_COLUMN: utc_hour_of_day(self.layout.time_column)}
            if self.layout.hourly
            else {}
        )
        return {self.layout.day_column: self.layout.day(), **hour_partition}


def _is_on_or_after(partition_value: str, day: date) -> bool:
    return partition_value != NULL_DAY and not is_before(partition_value, day)


def _rebalance_for_write(
    rows: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Shuffle so each partition's file count scales with its size, regardless of input order and partitioning."""
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", *partition_columns)
    return _repartition_with_salt(rows, partition_columns)


def _repartition_with_salt(
    rows: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Repartition by the partition columns and a salt, so hot partitions spanning many input tasks get many writers."""
    spark = rows.sparkSession
    salt = F.pmod(
        F.floor(F.spark_partition_id() / _UNSIZED_TASKS_PER_FILE),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(get_shuffle_partitions(spark), *partition_columns, salt)
