"""Rule-based risk scoring and insight id generation for anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.text import text_or_default
from tillstream.rules import DEFAULT_RULES, Rules

# Every anomaly starts at the base score, and each matching risk factor adds its points.
BASE_SCORE = 35
RISK_POINTS = {"no_goods": 35, "bulk": 25, "costly": 30, "bad_data": 20}
MAX_SCORE = 100

# Minimum score for each risk level.
RISK_LEVEL_THRESHOLDS = {"HIGH": 80, "MEDIUM": 55, "LOW": 0}

# Placeholder for missing values in ids and generated text.
MISSING = "None"
_ID_LENGTH = 32


def score_anomalies(anomalies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add or replace `risk_score` and `risk_level`."""
    return anomalies.withColumn("risk_score", risk_score(rules)).withColumn(
        "risk_level", risk_level()
    )


def risk_score(rules: Rules = DEFAULT_RULES) -> Column:
    """Compute the risk score from `anomaly_reason`, `quantity` and `order_amount`. Null values add no points.

    Reasons are matched by substring, so reasons from other rule sets and providers are also scored.
    """
    reason_contains = F.lower("anomaly_reason").contains
    factors = {
        "no_goods": reason_contains("non_positive_quantity"),
        "bulk": reason_contains("high_quantity")
        | (F.col("quantity") >= rules.high_quantity),
        "costly": reason_contains("high_value")
        | (F.col("order_amount") >= rules.high_amount),
        "bad_data": reason_contains("mismatch") | reason_contains("quality"),
    }
    added_points = sum(
        F.when(factors[factor], points).otherwise(0)
        for factor, points in RISK_POINTS.items()
    )
    return F.least(BASE_SCORE + added_points, F.lit(MAX_SCORE))


def risk_level() -> Column:
    """Return the highest risk level whose threshold `risk_score` meets."""
    return F.coalesce(
        *(
            F.when(F.col("risk_score") >= cutoff, level)
            for level, cutoff in RISK_LEVEL_THRESHOLDS.items()
        )
    )


def insight_id() -> Column:
    """Hash `order_id` and `anomaly_reason` into a deterministic id that is stable across runs."""
    natural_key = F.concat_ws(
        "|",
        text_or_default("order_id", MISSING),
        text_or_default("anomaly_reason", MISSING),
    )
    return F.substring(F.sha2(natural_key, 256), 1, _ID_LENGTH)
