"""Compact the small files that streaming loads leave in past date partitions."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.sources.files import get_file_sizes
from tillstream.sources.tables import LogTable, is_before

TARGET_FILE_BYTES = 128 << 20


def compact_closed_partitions(
    table: LogTable, cutoff_date: date, file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact partitions before `cutoff_date` into files of about `file_bytes`, and return the dates rewritten.

    Rows are unchanged, and partitions at or below their target file count are skipped. The table stays available:
    load IDs are preserved, so replays remain idempotent, and late-arriving rows are appended as separate loads.
    """
    table.swaps.recover()
    target_file_counts = {}
    for day in sorted(table.stored_days()):
        if is_before(day, cutoff_date):
            file_sizes = get_file_sizes(
                table.spark, table.path, f"{table.day_folder(day)}/*/*.parquet"
            )
            if len(file_sizes) > (
                target_count := math.ceil(sum(file_sizes) / file_bytes)
            ):
                target_file_counts[day] = target_count

    def repartition_for_write(df: DataFrame) -> DataFrame:
        day = table.layout.day().cast("string")
        file_counts = F.create_map(
            *(F.lit(value) for entry in target_file_counts.items() for value in entry)
        )
        # Salt by row position rather than content so that many identical rows do not cause skew.
        salted_df = df.withColumn(
            "file",
            F.pmod(F.xxhash64(F.monotonically_increasing_id()), file_counts[day]),
        )
        return salted_df.repartition(sum(target_file_counts.values()), day, "file")

    table.rewrite_days(target_file_counts, repartition_for_write, resize=False)
    return list(target_file_counts)


def daily_file_stats(table: LogTable) -> DataFrame:
    """Return `file_count` and `byte_count` for each `table_date` with data files, reading only file metadata."""
    reader = table.spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    partition_date = F.regexp_extract(
        "path", f"/{table.layout.day_column}=([^/]*)/", 1
    ).try_cast("date")
    files_by_date = reader.load(table.path).groupBy(partition_date.alias("table_date"))
    return files_by_date.agg(
        F.count("*").alias("file_count"), F.sum("length").alias("byte_count")
    )
