"""Select anomalies that still need an insight and build those insights."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import as_timestamp_column, utc_date
from tillstream.operators.explainers import Explainer, explain_by_template
from tillstream.operators.grouping import get_max_row_per_key
from tillstream.operators.lookups import join_lookup
from tillstream.operators.quality import is_invalid
from tillstream.operators.risk import insight_id, score_anomalies
from tillstream.rules import DEFAULT_RULES, Rules
from tillstream.schemas import INSIGHT_SCHEMA
from tillstream.sources.workspace import materialize


def filter_flagged_events(validated_events: DataFrame) -> DataFrame:
    """Return the events that need an insight: those that are invalid or have an anomaly reason."""
    return validated_events.filter(is_invalid() | F.col("is_anomaly"))


def build_insights(
    scored_anomalies: DataFrame,
    explainer: Explainer = explain_by_template,
    now: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build an insight row for each scored anomaly, appending the input columns listed in `keep`."""
    with_metadata = scored_anomalies.withColumns(
        {"insight_id": insight_id(), "generated_at": as_timestamp_column(now)}
    )
    return explainer(with_metadata).select(*INSIGHT_SCHEMA.names, *keep)


def unexplained_anomalies(anomalies: DataFrame, insights: DataFrame) -> DataFrame:
    """Return anomalies whose order has no insight, including duplicates. A null `order_id` never matches."""
    explained_orders = materialize(
        _get_explained_order_ids(insights), "explained-orders"
    )
    return join_lookup(anomalies, explained_orders, ["order_id"], "anti").select(
        *anomalies.columns
    )


def filter_new_insights(candidates: DataFrame, insights: DataFrame) -> DataFrame:
    """Return the candidates whose `insight_id` is not stored yet."""
    return candidates.join(insights, "insight_id", "left_anti")


def get_latest_anomalies(
    anomalies: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest scored anomaly and `row_count` per order and reason, breaking ties by highest risk."""
    scored_anomalies = score_anomalies(anomalies, rules)
    dedup_keys = ["order_id", "anomaly_reason"]
    return get_max_row_per_key(
        scored_anomalies,
        dedup_keys,
        ["event_timestamp", "risk_score"],
        F.count("*").alias("row_count"),
    )


def get_pending_anomalies(
    anomalies: DataFrame,
    insights: DataFrame,
    limit: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one scored anomaly to explain per new insight ID, with its source row count in `anomaly_rows`.

    Rows are deduplicated before the joins so that duplicates and null order IDs cannot create a hot key.
    `limit` keeps the latest rows and is applied last, so rows that can never be inserted do not count toward it.
    """
    unexplained = get_latest_anomalies(anomalies, rules).join(
        _get_explained_order_ids(insights), "order_id", "left_anti"
    )
    # Insight IDs can collide, e.g. for a null order ID and the order ID "None".
    candidates = get_max_row_per_key(
        unexplained.withColumn("insight_id", insight_id()),
        ["insight_id"],
        ["event_timestamp", "risk_score"],
        F.sum("row_count").alias("anomaly_rows"),
    )
    pending = filter_new_insights(candidates.drop("row_count"), insights)
    if limit is None:
        return pending
    tiebreakers = (F.asc_nulls_last("order_id"), F.asc_nulls_last("anomaly_reason"))
    return pending.orderBy(F.desc_nulls_last("event_timestamp"), *tiebreakers).limit(
        limit
    )


def rescore_stale_insights(
    insights: DataFrame,
    rules: Rules = DEFAULT_RULES,
    explainer: Explainer = explain_by_template,
) -> DataFrame:
    """Regenerate insights whose risk score or level changes under `rules`, keeping prior values in `old_*` columns."""
    old_value_columns = {
        "old_risk_score": "risk_score",
        "old_risk_level": "risk_level",
        "old_provider": "model_provider",
    }
    rescored = score_anomalies(
        insights.withColumns(
            {alias: F.col(name) for alias, name in old_value_columns.items()}
        ),
        rules,
    )
    return explainer(
        rescored.filter("risk_score != old_risk_score OR risk_level != old_risk_level")
    )


def insight_backlog(anomalies: DataFrame, insights: DataFrame) -> DataFrame:
    """Count anomalies per day and reason, broken down by insight status.

    `explained`: the order has an insight for this reason. `skipped`: it only has one for another reason, so this
    anomaly will never get its own. `waiting`: the order has no insight. `no_order`: the order ID is null.
    """
    anomaly_counts = anomalies.groupBy(
        "order_id", "anomaly_reason", utc_date("event_timestamp").alias("event_date")
    ).count()
    explained_orders = _get_explained_order_ids(insights).withColumn(
        "order_known", F.lit(True)
    )
    explained_reasons = insights.selectExpr(
        "order_id AS known_order", "anomaly_reason AS known_reason"
    ).distinct()
    join_condition = F.expr(
        "order_id = known_order AND anomaly_reason <=> known_reason"
    )
    status = (
        F.when(F.col("order_id").isNull(), "no_order")
        .when(F.col("known_order").isNotNull(), "explained")
        .when(F.col("order_known"), "skipped")
        .otherwise("waiting")
    )
    status_counts = (
        F.sum(F.when(status == name, F.col("count")).otherwise(0)).alias(
            f"{name}_count"
        )
        for name in ("explained", "skipped", "waiting", "no_order")
    )
    return (
        anomaly_counts.join(explained_orders, "order_id", "left")
        .join(explained_reasons, join_condition, "left")
        .groupBy("event_date", "anomaly_reason")
        .agg(F.sum("count").alias("anomaly_count"), *status_counts)
    )


def _get_explained_order_ids(insights: DataFrame) -> DataFrame:
    return insights.select("order_id").distinct()
