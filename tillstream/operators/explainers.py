"""Pluggable explainers that generate human-readable explanations for scored anomalies."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import format_money
from tillstream.functions.text import fill_template, text_or_default
from tillstream.operators.risk import MISSING

# Preserves all rows and adds or replaces `anomaly_explanation`, `recommended_action` and `model_provider`.
Explainer = Callable[[DataFrame], DataFrame]

# Provider name, explanation template and recommended action per risk level for the baseline explainer.
BASELINE_PROVIDER = "rules_based_ai_baseline"
UNKNOWN_REASON = "unknown anomaly"
EXPLANATION_TEMPLATE = (
    "Order {order_id} was flagged for {anomaly_reason}. "
    "The transaction came through the {sales_channel} channel in the {category} category, "
    "with quantity {quantity} and order amount {order_amount}. "
    "The event is classified as {risk_level} risk based on transaction size and data quality signals."
)
RECOMMENDED_ACTIONS = {
    "HIGH": "Review immediately, verify customer/order details, and confirm this is not fraud or test data.",
    "MEDIUM": "Review in the next operations cycle and compare against recent customer/category behavior.",
    "LOW": "Monitor trend volume; no immediate action required unless similar events increase.",
}


def format_anomaly_fields() -> dict[str, Column]:
    """Format a scored anomaly's fields as display strings for use in explanations."""
    plain_fields = ("order_id", "sales_channel", "category", "quantity", "risk_level")
    return {
        **{name: text_or_default(name, MISSING) for name in plain_fields},
        "anomaly_reason": text_or_default(
            F.nullif("anomaly_reason", F.lit("")), UNKNOWN_REASON
        ),
        "order_amount": text_or_default(format_money("order_amount"), MISSING),
    }


def explain_by_template(scored: DataFrame) -> DataFrame:
    """Add baseline explanations from a fixed template. Unknown risk levels fall back to the `LOW` action."""
    action_cases = (
        F.when(F.col("risk_level") == level, action)
        for level, action in RECOMMENDED_ACTIONS.items()
    )
    return scored.withColumns(
        {
            "anomaly_explanation": fill_template(
                EXPLANATION_TEMPLATE, **format_anomaly_fields()
            ),
            "recommended_action": F.coalesce(
                *action_cases, F.lit(RECOMMENDED_ACTIONS["LOW"])
            ),
            "model_provider": F.lit(BASELINE_PROVIDER),
        }
    )
