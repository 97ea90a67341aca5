"""Train a fraud scoring model on analyst labels, as a replacement for rule-based scores.

The model is an L2-regularised logistic regression on a few order features. It uses a time-based split to mirror
production: orders reviewed before a cutoff are used for training, and the later ones for evaluation.
"""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.text import text_or_default, lower_trim
from tillstream.functions.times import (
    as_timestamp_column,
    parse_iso_time,
    utc_hour_of_day,
)
from tillstream.learning.scales import log_magnitude
from tillstream.operators.grouping import get_max_row_per_key
from tillstream.operators.reviews import order_verdicts
from tillstream.sources.files import join_path
from tillstream.sources.workspace import materialize

logger = logging.getLogger(__name__)

NUMERIC_FEATURES = ("log_amount", "log_quantity")
CATEGORICAL_FEATURES = (
    "payment_method",
    "sales_channel",
    "part_of_day",
    "has_email",
    "has_goods",
)

# Inverse variance of the prior on each weight. It matters with hundreds of labels, and less as the data grows.
_PRIOR_STRENGTH = 2.0
_NUM_HASH_FEATURES = 1 << 12


@dataclass(frozen=True)
class FraudScores:
    """Per-order fraud scores and the test ROC AUC, which is None unless the test set contains both classes."""

    orders: DataFrame
    test_auc: float | None


def train_fraud_model(
    events: DataFrame, reviews: DataFrame, test_start: datetime, model_dir: str
) -> FraudScores:
    """Train on orders reviewed before `test_start` and score all orders.

    Writes the `model` and a `quality` report under the new directory `model_dir`. If the training set does not
    contain both classes, no model is trained or saved, and every order gets the same score.
    """
    orders = materialize(_labelled_orders(events, reviews, test_start), "order-traits")
    count_rows = orders.groupBy("data_split", "is_fraud").count().collect()
    counts = Counter({(split, label): count for split, label, count in count_rows})

    num_fraud = counts["train", True]
    num_legit = counts["train", False]
    if num_fraud and num_legit:
        model = _fit(orders.filter("data_split = 'train'"), num_fraud + num_legit)
        model.save(join_path(model_dir, "model"))
        scored = _predict_scores(model, orders)
    else:
        scored = orders.withColumn(
            "fraud_score", F.lit((num_fraud + 1) / (num_fraud + num_legit + 2))
        )

    can_evaluate = counts["test", True] and counts["test", False]
    test_auc = (
        _area_under_roc(scored.filter("data_split = 'test'")) if can_evaluate else None
    )
    events.sparkSession.range(1, numPartitions=1).select(
        F.lit(num_fraud + num_legit).alias("train_orders"),
        F.lit(counts["test", True] + counts["test", False]).alias("test_orders"),
        F.lit(test_auc).cast("double").alias("test_auc"),
    ).write.json(join_path(model_dir, "quality"))
    logger.info(
        "saved to %s; area under the ROC curve on the test orders: %s",
        model_dir,
        test_auc,
    )
    return FraudScores(
        scored.select("order_id", "data_split", "is_fraud", "fraud_score"), test_auc
    )


def score_orders(events: DataFrame, model_dir: str) -> DataFrame:
    """Compute the `fraud_score` of each order in the raw events using a previously saved model."""
    model = PipelineModel.load(join_path(model_dir, "model"))
    return _predict_scores(model, build_order_features(events)).select(
        "order_id", "fraud_score"
    )


def build_order_features(events: DataFrame) -> DataFrame:
    """Build one row of non-null features per order. Amended orders use the row with the largest `log_amount`."""
    features: dict[str, Column] = {
        "log_amount": log_magnitude("order_amount"),
        "log_quantity": log_magnitude("quantity"),
        "payment_method": text_or_default("payment_method", "unknown"),
        "sales_channel": text_or_default(lower_trim("sales_channel"), "unknown"),
        "part_of_day": text_or_default(
            F.floor(utc_hour_of_day(parse_iso_time("event_time")) / 6), "unknown"
        ),
        "has_email": text_or_default(F.trim("customer_email") != "", "false"),
        "has_goods": text_or_default(
            (F.col("quantity") > 0) & (F.col("order_amount") > 0), "false"
        ),
    }
    rows = (
        events.filter(F.col("order_id").isNotNull())
        .withColumns(features)
        .select("order_id", *features)
    )
    return get_max_row_per_key(rows, ["order_id"], ["log_amount"])


def _labelled_orders(
    events: DataFrame, reviews: DataFrame, test_start: datetime
) -> DataFrame:
    split = (
        F.when(F.col("is_fraud").isNull(), "unreviewed")
        .when(F.col("reviewed_at") < as_timestamp_column(test_start), "train")
        .otherwise("test")
    )
    return (
        build_order_features(events)
        .join(order_verdicts(reviews), "order_id", "left")
        .withColumn("data_split", split)
    )


def _fit(train_orders: DataFrame, num_rows: int) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES],
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(
        regParam=_PRIOR_STRENGTH / num_rows, standardization=False, tol=1e-4
    )
    return Pipeline(stages=[hasher, regression]).fit(_with_label(train_orders))


def _predict_scores(model: PipelineModel, orders: DataFrame) -> DataFrame:
    # Round for reproducibility: further digits depend on task completion order during training.
    return model.transform(orders).withColumn(
        "fraud_score", F.round(vector_to_array("probability")[1], 6)
    )


def _area_under_roc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="fraud_score").evaluate(
        _with_label(scored)
    )


def _with_label(orders: DataFrame) -> DataFrame:
    return orders.withColumn("label", F.col("is_fraud").cast("double"))
