"""Plans for the dashboard's KPI cards and charts."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import dashboard
from tillstream.plans.marts import anomaly_events
from tillstream.sources.warehouse import Warehouse


def kpi_cards(
    spark: SparkSession,
    data_dir: str,
    currencies: Collection[str] = ("USD",),
    channels: Collection[str] = ("web", "mobile"),
    categories: Collection[str] = ("audio", "kitchen", "footwear", "toys"),
) -> DataFrame:
    """Compute the KPI cards for the selected currencies, channels and categories."""
    slicers = {
        "currency": currencies,
        "sales_channel": channels,
        "category": categories,
    }
    return dashboard.kpi_cards(Warehouse(spark, data_dir).metrics.read(), slicers)


def kpi_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI cards for every combination of the three slicers, including "all"."""
    return dashboard.kpi_slicer_totals(Warehouse(spark, data_dir).metrics.read())


def sales_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross sales per minute."""
    return _get_chart_data(spark, data_dir, ["window_start"], ["gross_sales"])


def category_sales_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross sales per minute and category."""
    return _get_chart_data(
        spark, data_dir, ["window_start", "category"], ["gross_sales"]
    )


def orders_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per sales channel."""
    return _get_chart_data(spark, data_dir, ["sales_channel"], ["order_count"])


def category_currency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, sales and average order value by category and currency."""
    return _get_chart_data(
        spark,
        data_dir,
        ["category", "currency"],
        ["order_count", "gross_sales", "avg_order_value"],
    )


def anomalies_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per reason."""
    return dashboard.anomalies_by_reason(anomaly_events(spark, data_dir))


def invalid_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of ingested events that failed validation."""
    warehouse = Warehouse(spark, data_dir)
    return dashboard.invalid_event_rate(warehouse.facts.read(), warehouse.errors.read())


def average_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean risk score across all insights."""
    return dashboard.average_risk_score(Warehouse(spark, data_dir).insights.read())


def orders_by_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that have an insight, per risk level."""
    return dashboard.orders_by_risk_level(Warehouse(spark, data_dir).insights.read())


def _get_chart_data(
    spark: SparkSession, data_dir: str, dimensions: list[str], figures: list[str]
) -> DataFrame:
    metric_updates = Warehouse(spark, data_dir).metrics.read()
    return dashboard.aggregate_sales_by(metric_updates, *dimensions).select(
        *dimensions, *figures
    )
