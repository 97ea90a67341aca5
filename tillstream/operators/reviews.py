"""Fraud labels from analysts' order reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.grouping import get_max_row_per_key


def order_verdicts(reviews: DataFrame) -> DataFrame:
    """Return `order_id`, `is_fraud` and `reviewed_at` from the latest labeled review of each order."""
    labeled = reviews.filter(F.col("is_fraud").isNotNull())
    latest = get_max_row_per_key(labeled, ["order_id"], ["reviewed_at", "review_id"])
    return latest.select("order_id", "is_fraud", "reviewed_at")
