"""Plans that return estimates from sketches and trained models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.customer_sketches import CUSTOMER_SKETCHES, store_customer_sketches
from tillstream.learning import forecast, fraud, outliers
from tillstream.operators import sketches
from tillstream.plans.calendar import FORECAST_FROM, FRAUD_TEST_FROM, PERIOD_START
from tillstream.plans.events import valid_events
from tillstream.schemas import MESSAGE_ID_COLUMNS
from tillstream.sources.files import join_path
from tillstream.sources.warehouse import Warehouse
from tillstream.sources.workspace import create_scratch_folder


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, daily and overall distinct customers per channel from stored hourly sketches."""
    table = Warehouse.fresh(spark, "sketches").serving(CUSTOMER_SKETCHES)
    store_customer_sketches(Warehouse(spark, data_dir).facts, table)
    return sketches.unique_customers(table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per category and currency."""
    return sketches.estimate_order_value_quantiles(
        Warehouse(spark, data_dir).facts.read()
    )


def approx_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event-to-ingestion latency percentiles per hour."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.estimate_ingest_latency(
        warehouse.facts.read(), warehouse.errors.read()
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, IP addresses and products that occur in at least 1% of the raw events."""
    return sketches.find_heavy_hitters(Warehouse(spark, data_dir).read_events())


def learn_fraud_risk(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = FRAUD_TEST_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a fraud model on labels from before `test_from`, save it and return every order's fraud score."""
    warehouse = Warehouse(spark, data_dir)
    model_dir = model_dir or join_path(create_scratch_folder(spark, "fraud"), "model")
    return fraud.train_fraud_model(
        warehouse.read_events(), warehouse.read_reviews(), test_from, model_dir
    ).orders


def learn_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each valid order using an unsupervised model."""
    scored = outliers.outlier_scores(Warehouse(spark, data_dir).facts.read())
    return scored.select(
        *MESSAGE_ID_COLUMNS,
        "product_id",
        "quantity",
        "unit_price",
        "order_amount",
        "outlier_score"
    )


def forecast_hourly_orders(
    spark: SparkSession,
    data_dir: str,
    train_from: date = PERIOD_START,
    forecast_from: date = FORECAST_FROM,
) -> DataFrame:
    """Return forecast and actual hourly orders per channel for the two days after the training period."""
    return forecast.forecast_hourly_orders(
        valid_events(spark, data_dir), train_from, forecast_from
    )
