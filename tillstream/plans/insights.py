"""Plans that score and explain anomalies. Any writes go to a copy of the insight table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import insights as jobs
from tillstream.operators import insights, risk
from tillstream.operators.explainers import Explainer, explain_by_template
from tillstream.operators.quality import validate_and_flag
from tillstream.plans.marts import anomaly_events
from tillstream.sources.warehouse import INSIGHTS, Warehouse

_SCORED_ANOMALY_COLUMNS = (
    "insight_id",
    "order_id",
    "anomaly_reason",
    "event_timestamp",
    "risk_score",
    "risk_level",
)


def score_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score, risk level and insight id for every anomalous or invalid raw event."""
    checked_events = validate_and_flag(Warehouse(spark, data_dir).read_events())
    return risk.score_anomalies(insights.filter_flagged_events(checked_events)).select(
        risk.insight_id().alias("insight_id"),
        "event_id",
        "order_id",
        "quantity",
        "order_amount",
        "anomaly_reason",
        "risk_score",
        "risk_level",
    )


def explain_anomalies(
    spark: SparkSession, data_dir: str, explainer: Explainer = explain_by_template
) -> DataFrame:
    """Regenerate the explanation and recommended action for every stored insight."""
    explained = explainer(Warehouse(spark, data_dir).insights.read())
    return explained.select(
        "insight_id", "risk_level", "anomaly_explanation", "recommended_action"
    )


def build_insights(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the full insight, including score and explanation, for each stored anomaly without persisting it."""
    return insights.build_insights(
        risk.score_anomalies(anomaly_events(spark, data_dir)), now=as_of
    )


def unexplained_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insight job's backlog: anomalies whose order has no insight yet."""
    existing_insights = Warehouse(spark, data_dir).insights.read()
    return insights.unexplained_anomalies(
        anomaly_events(spark, data_dir), existing_insights
    )


def insight_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per day and reason that are explained, pending, permanently skipped or missing an order id."""
    return insights.insight_backlog(
        anomaly_events(spark, data_dir), Warehouse(spark, data_dir).insights.read()
    )


def refresh_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the insight job on its entire backlog and return the inserted insights."""
    return _run_insight_refresh(spark, data_dir, limit=None).select(
        *_SCORED_ANOMALY_COLUMNS, "model_provider", "generated_at"
    )


def refresh_newest_insights(
    spark: SparkSession, data_dir: str, limit: int = jobs.DEFAULT_LIMIT
) -> DataFrame:
    """Run the insight job on the latest unexplained anomalies and return the inserted insights."""
    return _run_insight_refresh(spark, data_dir, limit).select(*_SCORED_ANOMALY_COLUMNS)


def rescore_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all insights with the baseline rules and return those that changed."""
    existing = Warehouse(spark, data_dir).insights.read()
    target = Warehouse.fresh(spark, "rescored").insights
    return jobs.rescore_insights(existing, target).select(
        "insight_id",
        "old_risk_score",
        "old_risk_level",
        "old_provider",
        "risk_score",
        "risk_level",
        "model_provider",
    )


def _run_insight_refresh(
    spark: SparkSession, data_dir: str, limit: int | None
) -> DataFrame:
    working_copy = Warehouse(spark, data_dir).working_copy(INSIGHTS)
    return jobs.refresh_insights(
        anomaly_events(spark, data_dir), working_copy.insights, limit
    ).inserted
