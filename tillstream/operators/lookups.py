"""Join a large DataFrame to a lookup table of any size, handling skewed join keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.session import get_shuffle_partitions
from tillstream.sources.files import files_fit_within_size

MAX_BROADCAST_BYTES = 16 << 20

# A hot key fills a shuffle partition alone and has at least this share of rows, which caps the number of hot keys.
_MIN_HOT_KEY_SHARE = 0.001
# Size each salt bucket at a quarter of a partition, since several buckets may hash to the same one.
_SALT_BUCKETS_PER_TASK = 4
# Count keys in several small sketches so that no single task has to merge them all.
_SKETCHES, _KEYS_PER_SKETCH = 64, 128


def can_broadcast(lookup: DataFrame) -> bool:
    """Check whether the files of a stored table, e.g. one from `materialize`, are small enough to broadcast."""
    return files_fit_within_size(
        lookup.sparkSession, lookup.inputFiles(), MAX_BROADCAST_BYTES
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a stored table (inner, left, semi or anti), by broadcast if it fits and by `join_salted` otherwise."""
    if can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    return join_salted(rows, lookup, join_keys, how)


def join_salted(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with salting to spread hot keys across tasks, replicating their lookup rows for each salt bucket.

    Hot keys are detected in one pass over the join keys, which must have the same types on both sides.
    """
    key_hash = F.xxhash64(*join_keys)
    bucket_counts = compute_salt_bucket_counts(rows, join_keys)
    hashes = F.lit(list(bucket_counts)).cast("array<long>")
    counts = F.lit(list(bucket_counts.values())).cast("array<int>")
    num_buckets = F.coalesce(
        F.try_element_at(F.map_from_arrays(hashes, counts), key_hash), F.lit(1)
    )
    # Salt by partition ID: it spreads even exact duplicates and, unlike a random salt, is stable across retries.
    salted_rows = rows.withColumn("_salt", F.spark_partition_id() % num_buckets)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_rows.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def compute_salt_bucket_counts(
    rows: DataFrame, join_keys: Sequence[str]
) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets.

    Bucket counts are proportional to each key's share of rows, so they total only a few per shuffle partition.
    """
    hashes = rows.select(F.xxhash64(*join_keys).alias("key"))
    top_keys = F.call_function(
        "approx_top_k", F.col("key"), F.lit(_KEYS_PER_SKETCH), F.lit(_KEYS_PER_SKETCH)
    )
    sketches = hashes.groupBy(F.pmod("key", _SKETCHES)).agg(
        F.count("*").alias("rows"), top_keys.alias("common")
    )
    sketches = sketches.collect()
    total_rows = sum(sketch.rows for sketch in sketches)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return {
        key_hash: min(
            num_partitions,
            count,
            ceil(count / total_rows * num_partitions * _SALT_BUCKETS_PER_TASK),
        )
        for sketch in sketches
        for key_hash, count in sketch.common
        if count >= total_rows * max(_MIN_HOT_KEY_SHARE, 1 / num_partitions)
    }
