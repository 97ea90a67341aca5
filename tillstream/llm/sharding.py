"""Size-balanced sharding by sampled range partitioning, using only DataFrame functions.

Documents are ordered by text hash and then by id, which randomizes the corpus order and keeps duplicate texts
adjacent. Quantiles of a size-weighted sample give the range bounds. Exact range sizes are then computed, and
oversized ranges are resampled and split again. Each shard consists of consecutive ranges.

Only samples and per-range statistics are collected to the driver. They scale with the number of ranges, not rows.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillstream.llm.documents import document_id, text_or_empty, uniform
from tillstream.sources.workspace import materialize

# Bytes added to each record's text size to account for its id.
RECORD_OVERHEAD = 8

_SAMPLES_PER_RANGE = 16
_SUBRANGES = 8
_LOWEST_ID = -(1 << 63)
_HIGHEST_ID = (1 << 63) - 1

# Inclusive lower bound of a range, as (text hash, id).
RangeBound = tuple[int, int]


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for size-balanced sharding.

    A shard deviates from the mean size by at most the fraction `tolerance`, or by the largest record if greater.
    Duplicate texts share a shard unless they exceed that margin in total. A task sorts at most `range_rows` records.
    """

    shards: int
    tolerance: float = 0.02
    range_rows: int = 4_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.range_rows < 1 or self.tolerance <= 0:
            raise ValueError("shards, tolerance and range_rows must be positive")


def assign_shards(
    documents_df: DataFrame, config: ShardingConfig, *extra_cols: Column
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `shard` and `slot`, plus the named expressions in `extra_cols`.

    Slots are contiguous within a shard. Null text is treated as empty. Records are never split, so a very large
    record or too few records can leave shards empty. Rows with the same text and id (including null) always get
    adjacent slots in one shard. Other columns are ignored, and empty input produces empty output.
    """
    records_df = documents_df.select(
        *_build_record_columns(config),
        F.struct(document_id(), *extra_cols).alias("row"),
    )
    records_df = materialize(records_df, "records")
    extra_fields = [
        F.col("row")[name].alias(name)
        for name in records_df.schema["row"].dataType.names[1:]
    ]
    assigned_df = _assign_shard_and_slot(
        records_df, *_find_ranges(records_df, config), config.shards
    )
    return assigned_df.select(
        F.col("row")["doc_id"].alias("doc_id"), "size", "shard", "slot", *extra_fields
    )


def write_shards(documents_df: DataFrame, config: ShardingConfig, path: str) -> None:
    """Write `slot` and the `row` struct as Parquet to the new directory `path`, partitioned by `shard`.

    The texts are shuffled once, by range, so multiple tasks write each shard.
    """
    bounds, range_stats = _find_ranges(
        documents_df.select(*_build_record_columns(config)), config
    )
    assigned_df = _assign_shard_and_slot(
        documents_df.select(*_build_record_columns(config), F.struct("*").alias("row")),
        bounds,
        range_stats,
        config.shards,
    )
    assigned_df.select("shard", "slot", "row").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _build_record_columns(config: ShardingConfig) -> list[Column]:
    return [
        F.shiftright(F.xxhash64(text_or_empty(), F.lit(config.seed)), 1).alias("key"),
        F.coalesce(document_id(), F.lit(_LOWEST_ID)).alias("id"),
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD).alias("size"),
    ]


def _find_ranges(
    records_df: DataFrame, config: ShardingConfig
) -> tuple[list[RangeBound], list[Row]]:
    """Split ranges until none is oversized, and return the bounds and the statistics of each non-empty range."""
    # Duplicate rows cannot be split across ranges, so sample them as one record with their combined size.
    aggregations = (
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
        F.max("size").alias("largest"),
    )
    records_df = materialize(
        records_df.groupBy("key", "id").agg(*aggregations), "distinct-records"
    )
    bounds: list[RangeBound] = []
    for attempt in count():
        ranged_df = records_df.withColumn("range", _find_range_index(bounds))
        stats_df = ranged_df.groupBy("range").agg(
            F.sum("size").alias("bytes"),
            F.sum("rows").alias("rows"),
            F.max("largest").alias("largest"),
            (F.min("key") == F.max("key")).alias("one_key"),
            (F.min("id") == F.max("id")).alias("one_id"),
        )
        range_stats = sorted(stats_df.collect())
        subrange_counts = dict(_find_oversized_ranges(range_stats, config))
        if not subrange_counts:
            return bounds, range_stats
        bounds = sorted(
            {
                *bounds,
                *_sample_range_bounds(ranged_df, range_stats, subrange_counts, attempt),
            }
        )


def _find_oversized_ranges(
    range_stats: Sequence[Row], config: ShardingConfig
) -> Iterator[tuple[int, int]]:
    """Yield (range index, subrange count) for ranges with too many rows, or too many bytes across a shard boundary."""
    if not range_stats:
        return
    total_bytes = sum(stats.bytes for stats in range_stats)
    margin = max(
        config.tolerance * total_bytes / config.shards,
        *(stats.largest for stats in range_stats),
    )
    for stats, end in zip(
        range_stats, accumulate(stats.bytes for stats in range_stats)
    ):
        num_boundaries = (end * config.shards - 1) // total_bytes - (
            end - stats.bytes
        ) * config.shards // total_bytes
        is_coarse = num_boundaries > 0 and stats.bytes > margin
        if (is_coarse or stats.rows > config.range_rows) and not (
            stats.one_key and stats.one_id
        ):
            yield stats.range, max(
                _SUBRANGES * (num_boundaries + 1),
                2 * math.ceil(stats.rows / config.range_rows),
            )


def _sample_range_bounds(
    ranged_df: DataFrame,
    range_stats: Sequence[Row],
    subrange_counts: dict[int, int],
    seed: int,
) -> Iterator[RangeBound]:
    """Yield bounds at the byte quantiles of each oversized range, estimated from a size-weighted sample."""
    stats_by_range = {stats.range: stats for stats in range_stats}
    samples_per_byte = [0.0] * (range_stats[-1].range + 1)
    for range_idx, num_subranges in subrange_counts.items():
        samples_per_byte[range_idx] = (
            num_subranges * _SAMPLES_PER_RANGE / stats_by_range[range_idx].bytes
        )
    probability = (
        F.col("size") * _array_literal(samples_per_byte, "double")[F.col("range")]
    )
    sampled_df = (
        ranged_df.filter(uniform("key", "id", F.lit(seed)) < probability)
        .select("range", "key", "id", "size")
        .distinct()
    )

    for range_idx, sample in groupby(
        sorted(sampled_df.collect()), key=lambda record: record.range
    ):
        sample = list(sample)
        # Weight a record by its own size if it was sampled with probability 1, otherwise by the bytes per sample.
        cum_weights = list(
            accumulate(
                max(record.size, 1 / samples_per_byte[range_idx]) for record in sample
            )
        )
        quantiles = [
            0,
            *(
                int(cum_weight / cum_weights[-1] * subrange_counts[range_idx])
                for cum_weight in cum_weights
            ),
        ]
        for record, start_quantile, end_quantile in zip(
            sample, quantiles, quantiles[1:]
        ):
            if end_quantile > start_quantile and stats_by_range[range_idx].one_key:
                yield from (
                    (record.key, record.id),
                    (record.key, min(record.id + 1, _HIGHEST_ID)),
                )
            elif end_quantile > start_quantile:
                yield from ((record.key, _LOWEST_ID), (record.key + 1, _LOWEST_ID))


def _find_range_index(bounds: Sequence[RangeBound]) -> Column:
    """Find each record's range index (the number of bounds at or before it) by binary search."""
    bounds_array = _array_literal(bounds, "array<long>")
    strides = _array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(acc: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, acc + stride - 1) <= F.array("key", "id"), acc + stride
        ).otherwise(acc)

    return F.aggregate(strides, F.lit(0), advance)


def _assign_shard_and_slot(
    records_df: DataFrame,
    bounds: Sequence[RangeBound],
    range_stats: Sequence[Row],
    num_shards: int,
) -> DataFrame:
    """Add `shard` and `slot` columns, assigning each range to the shard that contains its byte midpoint."""
    total_bytes = sum(stats.bytes for stats in range_stats)
    shard_by_range = [0] * (len(bounds) + 1)
    slot_offsets = [0] * (len(bounds) + 1)
    shard_row_counts = [0] * num_shards
    for stats, end in zip(
        range_stats, accumulate(stats.bytes for stats in range_stats)
    ):
        shard = (2 * end - stats.bytes) * num_shards // (2 * total_bytes)
        shard_by_range[stats.range], slot_offsets[stats.range] = (
            shard,
            shard_row_counts[shard],
        )
        shard_row_counts[shard] += stats.rows

    position = F.row_number().over(Window.partitionBy("range").orderBy("key", "id")) - 1
    return records_df.withColumn("range", _find_range_index(bounds)).withColumns(
        {
            "shard": _array_literal(shard_by_range, "int")[F.col("range")],
            "slot": _array_literal(slot_offsets, "long")[F.col("range")] + position,
        }
    )


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from JSON to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
