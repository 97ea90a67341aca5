"""Time-dependent reports, evaluated as of the end of the trading period."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import insights, marts
from tillstream.plans.calendar import PERIOD_END


def realtime_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, sales, average order value and anomaly count for the final hour."""
    return marts.realtime_kpis(spark, data_dir, PERIOD_END)


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final hour's totals, top category and top channel, with a text summary."""
    return marts.business_summary(spark, data_dir, PERIOD_END)


def hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final hour's totals from the fact table."""
    return marts.hourly_totals(spark, data_dir, PERIOD_END)


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-selling category in the final hour."""
    return marts.top_category(spark, data_dir, PERIOD_END)


def top_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-selling channel in the final hour."""
    return marts.top_channel(spark, data_dir, PERIOD_END)


def last_hour_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories and channels by sales in the final hour."""
    return marts.last_hour_leaders(spark, data_dir, PERIOD_END)


def last_hour_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final hour's totals per currency with the previous hour's."""
    return marts.last_hour_by_currency(spark, data_dir, PERIOD_END)


def build_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an insight for each stored anomaly as of the end of the period."""
    return insights.build_insights(spark, data_dir, PERIOD_END)
