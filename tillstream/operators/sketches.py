"""Approximate statistics in bounded memory: distinct customers, quantiles and heavy hitters."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.distinct import distinct_sketch
from tillstream.functions.times import DAY, HOUR, floor_time, seconds_between
from tillstream.operators.grouping import explode_structs, build_struct

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def build_customer_sketches(facts: DataFrame) -> DataFrame:
    """Compute the order count and a mergeable HyperLogLog sketch of customer ids per hour and channel."""
    return (
        facts.filter(F.col("event_timestamp").isNotNull())
        .groupBy(
            floor_time("event_timestamp", HOUR).alias("hour_start"), "sales_channel"
        )
        .agg(
            F.count("*").alias("order_count"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches into hourly, daily and overall order counts and distinct customer estimates per channel."""
    periods = explode_structs(
        build_struct(grain=F.lit("hour"), period_start="hour_start"),
        build_struct(grain=F.lit("day"), period_start=floor_time("hour_start", DAY)),
        build_struct(grain=F.lit("all"), period_start=F.lit(None).cast("timestamp")),
    )
    return (
        sketches.select("*", periods)
        .groupBy("grain", "period_start", "sales_channel")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "unique_customers"
            ),
        )
    )


def estimate_order_value_quantiles(facts: DataFrame) -> DataFrame:
    """Return the order count and approximate p50, p90 and p99 order amounts per category and currency."""
    quantiles = _quantiles(
        "order_amount", {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}
    )
    return facts.groupBy("category", "currency").agg(
        F.count("*").alias("order_count"), *quantiles
    )


def estimate_ingest_latency(facts: DataFrame, errors: DataFrame) -> DataFrame:
    """Return approximate percentiles and the maximum of event-to-ingestion latency in seconds, per ingestion hour."""
    ingested = facts.unionByName(errors).filter(F.col("event_timestamp").isNotNull())
    quantiles = _quantiles(
        "latency", {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    )
    return (
        ingested.withColumn(
            "latency", seconds_between("event_timestamp", "ingestion_timestamp")
        )
        .groupBy(floor_time("ingestion_timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("event_count"),
            F.max("latency").alias("max_seconds"),
            *quantiles,
        )
    )


def find_heavy_hitters(
    events: DataFrame,
    fields: Sequence[str] = ("customer_id", "ip_address", "product_id"),
    min_share: float = 0.01,
) -> DataFrame:
    """Return the non-null values of each field that occur in at least `min_share` of the events, with their counts.

    The first pass finds up to `2 / min_share` frequent-item candidates per field, with no false negatives. The
    second pass counts them and groups all other values into one bucket, so the long tail is never shuffled.
    """
    candidates = events.freqItems(list(fields), min_share / 2).first()
    field_structs = (
        build_struct(
            field_name=F.lit(name),
            field_value=F.when(F.col(name).isin(values), F.col(name)),
        )
        for name, values in zip(fields, candidates, strict=True)
    )
    return (
        events.select(explode_structs(*field_structs))
        .groupBy("field_name", "field_value")
        .agg(F.count("*").alias("estimated_count"))
        .withColumn(
            "share",
            F.col("estimated_count")
            / F.sum("estimated_count").over(Window.partitionBy("field_name")),
        )
        .filter(F.col("field_value").isNotNull() & (F.col("share") >= min_share))
        .drop("share")
    )


def _quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    quantiles = F.percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
