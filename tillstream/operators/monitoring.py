"""Ingestion health metrics: row counts, throughput, consumer lag, offset gaps and data quality alerts."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import MINUTE, SECOND, floor_time
from tillstream.operators.grouping import (
    LARGE_BLOCK_SIZE,
    explode_structs,
    build_struct,
    compute_prefix_aggregates,
    union_by_name,
)
from tillstream.operators.quality import is_invalid
from tillstream.rules import AlertLimits
from tillstream.schemas import MESSAGE_ID_COLUMNS

_OFFSETS_PER_WORD = 64


def table_count(table_name: str, df: DataFrame, time_column: str) -> DataFrame:
    """Return one row with the table's name, row count and latest timestamp."""
    stats = df.agg(
        F.count("*").alias("row_count"), F.max(time_column).alias("latest_time")
    )
    return stats.select(F.lit(table_name).alias("table_name"), "*")


def rows_per_batch(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows written per table and batch, with the table's cumulative row count after each batch."""
    labeled_tables = (
        df.select(F.lit(name).alias("table_name"), "batch_id")
        for name, df in tables.items()
    )
    batch_counts = (
        union_by_name(labeled_tables).groupBy("table_name", "batch_id").count()
    )
    return compute_prefix_aggregates(
        batch_counts, ["table_name"], "batch_id", ["count"]
    ).select(
        "table_name",
        "batch_id",
        F.col("count").alias("row_count"),
        (F.zeroifnull("count_before") + F.col("count")).alias("rows_so_far"),
    )


def quality_by_period(
    validated_events: DataFrame,
    time_column: str,
    period: timedelta,
    thresholds: AlertLimits,
) -> DataFrame:
    """Count total, invalid and anomalous events per clock-aligned period and flag threshold breaches.

    Events with a null timestamp are grouped under a null `period_start`.
    """
    counts = validated_events.groupBy(
        floor_time(time_column, period).alias("period_start")
    ).agg(
        F.count("*").alias("event_count"),
        F.count_if(is_invalid()).alias("invalid_count"),
        F.count_if("is_anomaly").alias("anomaly_count"),
    )
    invalid_rate = F.col("invalid_count") / F.col("event_count")
    return counts.withColumns(
        {
            "invalid_rate": invalid_rate,
            "rate_alert": (F.col("event_count") >= thresholds.min_events)
            & (invalid_rate > thresholds.invalid_rate),
            "count_alert": F.col("anomaly_count") > thresholds.anomaly_count,
        }
    )


def filter_alerting_periods(periods: DataFrame) -> DataFrame:
    """Return the periods that exceed at least one alert threshold."""
    return periods.filter("rate_alert OR count_alert")


def topic_throughput(messages: DataFrame) -> DataFrame:
    """Compute message and byte counts, peak messages per second and the busiest partition per topic and minute."""
    message_bytes = sum(
        F.coalesce(F.octet_length(column).cast("long"), F.lit(0))
        for column in ("message_key", "message_value")
    )
    per_second_counts = messages.groupBy(
        "topic",
        floor_time("kafka_timestamp", MINUTE).alias("minute_start"),
        floor_time("kafka_timestamp", SECOND).alias("second"),
        "kafka_partition",
    ).agg(F.count("*").alias("messages"), F.sum(message_bytes).alias("bytes"))

    minute_keys = ["topic", "minute_start"]
    subtotals = per_second_counts.groupingSets(
        [[*minute_keys, "second"], [*minute_keys, "kafka_partition"]],
        *minute_keys,
        "second",
        "kafka_partition",
    ).agg(F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"))

    is_second_subtotal = F.col("second").isNotNull()
    count_per_second = F.when(is_second_subtotal, F.col("messages"))
    count_per_partition = F.when(~is_second_subtotal, F.col("messages"))
    return subtotals.groupBy(*minute_keys).agg(
        F.sum(count_per_second).alias("message_count"),
        (F.sum(count_per_second) / MINUTE.total_seconds()).alias("messages_per_second"),
        F.sum(F.when(is_second_subtotal, F.col("bytes"))).alias("byte_count"),
        F.max(count_per_second).alias("peak_per_second"),
        F.max_by(
            "kafka_partition", F.struct(count_per_partition, -F.col("kafka_partition"))
        ).alias("busiest_partition"),
        (F.max(count_per_partition) / F.sum(count_per_second)).alias("busiest_share"),
    )


def consumer_lag(facts: DataFrame, errors: DataFrame) -> DataFrame:
    """Count arrived messages, loaded messages and the end-of-minute backlog per partition and active minute.

    Lag is reconstructed from stored rows, so no broker is needed. Duplicates count once, at their first ingestion.
    """
    ingested = facts.unionByName(errors).filter(F.col("kafka_offset").isNotNull())
    messages = ingested.groupBy(*MESSAGE_ID_COLUMNS).agg(
        F.min("kafka_timestamp").alias("arrival"),
        F.min("ingestion_timestamp").alias("load"),
    )
    one, zero = F.lit(1), F.lit(0)
    # The consumer's clock may be behind the broker's, so clamp the load time to no earlier than the arrival time.
    deltas = explode_structs(
        build_struct(time="arrival", arrived=one, loaded=zero),
        build_struct(time=F.greatest("arrival", "load"), arrived=zero, loaded=one),
    )
    lag_events = messages.select("*", deltas).withColumn(
        "minute", F.unix_seconds(floor_time("time", MINUTE))
    )
    return compute_prefix_aggregates(
        lag_events, ["topic", "kafka_partition"], "minute", ["arrived", "loaded"]
    ).selectExpr(
        "topic",
        "kafka_partition",
        "timestamp_seconds(minute) AS minute_start",
        "arrived AS arrived_count",
        "loaded AS loaded_count",
        "coalesce(arrived_before - loaded_before, 0) + arrived - loaded AS waiting_count",
    )


def offset_gaps(facts: DataFrame, errors: DataFrame) -> DataFrame:
    """Find offset ranges missing from both tables, between each partition's first and last stored offsets.

    Offsets are packed into 64-bit bitmaps before the first shuffle, which also deduplicates them. Only the
    boundaries of consecutive runs in each bitmap are shuffled again, and no task sorts a whole Kafka partition.
    """
    partition_keys = ["topic", "kafka_partition"]
    bit_index = F.pmod("kafka_offset", _OFFSETS_PER_WORD)
    bitmaps = (
        facts.select(*MESSAGE_ID_COLUMNS)
        .union(errors.select(*MESSAGE_ID_COLUMNS))
        .groupBy(*partition_keys, (F.col("kafka_offset") - bit_index).alias("base"))
        .agg(
            F.bit_or(
                F.call_function(
                    "shiftleft", F.lit(1).cast("long"), bit_index.cast("int")
                )
            ).alias("bits")
        )
    )
    boundaries = compute_prefix_aggregates(
        _find_run_boundaries(bitmaps),
        partition_keys,
        "offset",
        ["present", "opens_run"],
        F.max,
        LARGE_BLOCK_SIZE,
    )
    return boundaries.filter("opens_run AND offset > present_before + 1").selectExpr(
        *partition_keys,
        "present_before + 1 AS first_missing",
        "offset - 1 AS last_missing",
        "offset - present_before - 1 AS missing_count",
    )


def _find_run_boundaries(bitmaps: DataFrame) -> DataFrame:
    """Return one row per offset that starts or ends a run of consecutive offsets within its bitmap."""
    return (
        bitmaps.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_OFFSETS_PER_WORD - 1)))
        )
        .withColumns(
            {
                "opens_run": F.expr("getbit(bits & ~shiftleft(bits, 1), bit) = 1"),
                "closes_run": F.expr(
                    "getbit(bits & ~shiftrightunsigned(bits, 1), bit) = 1"
                ),
            }
        )
        .filter("opens_run OR closes_run")
        .selectExpr("*", "base + bit AS offset", "base + bit AS present")
    )
