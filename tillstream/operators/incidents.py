"""Group similar anomalies into incidents so they can be triaged by pattern instead of row by row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.distinct import estimate_distinct
from tillstream.functions.times import HOUR, floor_time
from tillstream.operators.marts import anomaly_events
from tillstream.operators.quality import QUALITY_CHECKS
from tillstream.operators.risk import risk_score
from tillstream.rules import DEFAULT_RULES, Rules
from tillstream.schemas import ANOMALY_COLUMNS

PATTERN_COLUMNS = ("anomaly_reason", "failed_checks", "source_system")

# Surge thresholds: minimum event count, minimum observed-to-expected ratio and maximum p-value.
SURGE_MIN_EVENTS = 5
SURGE_FACTOR = 2.0
SURGE_P_VALUE = 1e-4


def cluster_similar_anomalies(
    facts_df: DataFrame, errors_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign every anomaly to exactly one incident and return one row per incident.

    Anomalies are similar if they share a pattern: reason, failed checks and source system. Consecutive hours
    in which a pattern far exceeds its baseline share of traffic form one `surge` incident, and the pattern's
    remaining anomalies form a single `background` incident. Neither an overall traffic increase (such as a
    promotion) nor duplicates of one resent or reloaded event count as a surge.
    """
    hourly_df = _classify_hours(
        _aggregate_hourly_patterns(facts_df, errors_df, rules).join(
            _compute_hourly_traffic_shares(facts_df, errors_df), "hour_start", "left"
        )
    )

    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    row_number = F.row_number().over(
        Window.partitionBy(*PATTERN_COLUMNS, "kind").orderBy("hour_start")
    )
    island_id = F.when(
        F.col("kind") == "surge",
        F.unix_seconds("hour_start") / HOUR.total_seconds() - row_number,
    )
    return (
        hourly_df.withColumn("run", island_id)
        .groupBy("kind", *PATTERN_COLUMNS, "run")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("anomaly_count").alias("anomaly_count"),
            F.sum("total_risk").alias("total_risk"),
            F.max("max_risk_score").alias("max_risk_score"),
            F.max("example")["order_id"].alias("example_order_id"),
        )
        .select(_incident_id().alias("incident_id"), "*")
        .drop("run")
    )


def _aggregate_hourly_patterns(
    facts_df: DataFrame, errors_df: DataFrame, rules: Rules
) -> DataFrame:
    failure_labels = (
        F.when(~F.col(flag), f"{rule} failed").when(
            F.col(flag).isNull(), f"{rule} undecided"
        )
        for rule, flag in QUALITY_CHECKS.items()
    )
    columns = (*ANOMALY_COLUMNS, "event_id", "source_system", *QUALITY_CHECKS.values())
    return (
        anomaly_events(facts_df, errors_df, columns)
        .withColumns(
            {
                "failed_checks": F.concat_ws(", ", *failure_labels),
                "risk": risk_score(rules),
            }
        )
        .groupBy(
            *PATTERN_COLUMNS, floor_time("event_timestamp", HOUR).alias("hour_start")
        )
        .agg(
            F.min("event_timestamp").alias("first_time"),
            F.max("event_timestamp").alias("last_time"),
            F.count("*").alias("anomaly_count"),
            estimate_distinct(F.struct("event_id", "event_timestamp")).alias(
                "distinct_events"
            ),
            F.sum("risk").alias("total_risk"),
            F.max("risk").alias("max_risk_score"),
            F.max(
                F.when(F.col("order_id").isNotNull(), F.struct("risk", "order_id"))
            ).alias("example"),
        )
    )


def _compute_hourly_traffic_shares(
    facts_df: DataFrame, errors_df: DataFrame
) -> DataFrame:
    """Return one row per hour with its share of all loaded events that have a non-null timestamp."""
    timestamps_df = (
        facts_df.select("event_timestamp")
        .union(errors_df.select("event_timestamp"))
        .dropna()
    )
    hourly_df = timestamps_df.groupBy(
        floor_time("event_timestamp", HOUR).alias("hour_start")
    ).count()
    traffic_share = F.col("count") / hourly_df.agg(F.sum("count")).scalar()
    return hourly_df.select("hour_start", traffic_share.alias("traffic_share"))


def _classify_hours(hourly_df: DataFrame) -> DataFrame:
    timestamped_count = F.when(
        F.col("hour_start").isNotNull(), F.col("distinct_events")
    )
    baseline = F.sum(timestamped_count).over(
        Window.partitionBy(*PATTERN_COLUMNS)
    ) * F.col("traffic_share")
    observed = F.col("distinct_events")
    expected = F.col("expected")
    # Chernoff bound on the upper tail of a Poisson count.
    p_value = F.exp(observed - expected - observed * F.log(observed / expected))
    is_surge = (
        (observed >= SURGE_MIN_EVENTS)
        & (observed >= SURGE_FACTOR * expected)
        & (p_value < SURGE_P_VALUE)
    )
    return hourly_df.withColumn("expected", baseline).withColumn(
        "kind", F.when(is_surge, "surge").otherwise("background")
    )


def _incident_id() -> Column:
    """Hash the pattern and, for a surge, its first hour into an id that is stable as the incident grows."""
    surge_start = F.when(
        F.col("kind") == "surge", F.unix_seconds(floor_time("first_time", HOUR))
    )
    return F.substring(
        F.sha2(F.to_json(F.struct(*PATTERN_COLUMNS, surge_start.alias("start"))), 256),
        1,
        32,
    )
