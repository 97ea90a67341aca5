"""Plans for the reporting views. Plans that cover recent hours read only the relevant date partitions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.times import HOUR, to_utc
from tillstream.operators import marts
from tillstream.operators.metrics import get_latest_metrics
from tillstream.sources.tables import LogTable
from tillstream.sources.warehouse import Warehouse


def realtime_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the order count, sales, average order value and anomaly count for the last hour."""
    return marts.realtime_kpis(
        _read_recent(Warehouse(spark, data_dir).metrics, as_of), as_of
    )


def business_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the last hour's totals, top category and top channel, with a text summary."""
    warehouse = Warehouse(spark, data_dir)
    return marts.business_summary(
        _read_recent(warehouse.facts, as_of),
        _read_recent(warehouse.metrics, as_of),
        as_of,
    )


def hourly_totals(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the last hour's totals from the fact table, which includes late events dropped from the metrics."""
    return marts.hourly_totals(
        _read_recent(Warehouse(spark, data_dir).facts, as_of), as_of
    )


def top_category(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the top-selling category in the last hour."""
    return marts.top_seller(
        _read_recent(Warehouse(spark, data_dir).metrics, as_of), "category", as_of
    )


def top_channel(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the top-selling channel in the last hour."""
    return marts.top_seller(
        _read_recent(Warehouse(spark, data_dir).metrics, as_of), "sales_channel", as_of
    )


def last_hour_leaders(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Rank categories and channels by sales in the last hour."""
    return marts.last_hour_leaders(
        _read_recent(Warehouse(spark, data_dir).metrics, as_of), as_of
    )


def last_hour_by_currency(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Compare the last hour's totals per currency with the previous hour's."""
    return marts.last_hour_by_currency(
        _read_recent(Warehouse(spark, data_dir).facts, as_of), as_of
    )


def hourly_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly totals, top category and top channel over the full history."""
    return marts.hourly_summary_history(Warehouse(spark, data_dir).facts.read())


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each group in the metric log, with its batch id."""
    return get_latest_metrics(Warehouse(spark, data_dir).metrics.read())


def sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current one-minute metrics per channel, category and currency."""
    return marts.sales_trends(Warehouse(spark, data_dir).metrics.read())


def anomaly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of flagged fact rows and all invalid events."""
    warehouse = Warehouse(spark, data_dir)
    return marts.anomaly_events(warehouse.facts.read(), warehouse.errors.read())


def insight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-facing view of all insights."""
    return marts.insight_feed(Warehouse(spark, data_dir).insights.read())


def latest_insights(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the most recently generated insights."""
    return marts.latest_insights(Warehouse(spark, data_dir).insights.read(), limit)


def _read_recent(table: LogTable, as_of: datetime | None) -> DataFrame:
    return table.read(since=(to_utc(as_of or datetime.now(UTC)) - 2 * HOUR).date())
