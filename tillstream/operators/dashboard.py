"""Aggregations for the dashboard's KPI cards and charts. Sales use the latest rows of the metric log."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.metrics import (
    MEASURES,
    build_rollup_measures,
    get_latest_metrics,
)
from tillstream.schemas import SLICER_COLUMNS

# Maps each slicer to the flag column indicating that it is rolled up to "all".
ROLLUP_FLAG_COLUMNS = {
    "sales_channel": "all_channels",
    "category": "all_categories",
    "currency": "all_currencies",
}


def aggregate_sales_by(updates_df: DataFrame, *dimensions: str) -> DataFrame:
    """Aggregate orders, sales, average order value and anomalies by any of minute, channel, category and currency."""
    return (
        get_latest_metrics(updates_df)
        .groupBy(*dimensions)
        .agg(*build_rollup_measures())
    )


def kpi_cards(
    updates_df: DataFrame, slicers: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return one row of KPIs for the selected slicer values. All KPIs are null if no rows match."""
    if unknown_slicers := set(slicers) - set(SLICER_COLUMNS):
        raise ValueError(
            f"unknown slicers {sorted(unknown_slicers)}; choose from {SLICER_COLUMNS}"
        )
    for name, values in slicers.items():
        updates_df = updates_df.filter(F.col(name).isin(list(values)))
    return aggregate_sales_by(updates_df).select(
        "gross_sales", "order_count", "avg_order_value", "anomaly_count"
    )


def kpi_slicer_totals(updates_df: DataFrame) -> DataFrame:
    """Compute KPIs for every slicer combination with sales. Rollup flags distinguish "all" from a stored null."""
    rollup_flags = [
        (F.grouping(name) == 1).alias(flag)
        for name, flag in ROLLUP_FLAG_COLUMNS.items()
    ]
    # Pre-aggregate over time so that the cube's 8x expansion applies to only a few rows.
    cube_df = (
        aggregate_sales_by(updates_df, *SLICER_COLUMNS)
        .cube(*SLICER_COLUMNS)
        .agg(*rollup_flags, *build_rollup_measures())
    )
    return cube_df.select(*ROLLUP_FLAG_COLUMNS.values(), *SLICER_COLUMNS, *MEASURES)


def anomalies_by_reason(anomalies_df: DataFrame) -> DataFrame:
    """Count anomalies by reason, including null reasons."""
    return anomalies_df.groupBy("anomaly_reason").agg(
        F.count("*").alias("anomaly_count")
    )


def invalid_event_rate(facts_df: DataFrame, errors_df: DataFrame) -> DataFrame:
    """Compute the fraction of loaded events routed to the error table, or null if nothing was loaded."""
    loaded_df = facts_df.select(F.lit(False).alias("rejected")).union(
        errors_df.select(F.lit(True))
    )
    return loaded_df.agg(
        F.count_if(~F.col("rejected")).alias("valid_count"),
        F.count_if("rejected").alias("invalid_count"),
        F.try_divide(F.count_if("rejected"), F.count("*")).alias("invalid_rate"),
    )


def average_risk_score(insights_df: DataFrame) -> DataFrame:
    """Return the insight count and mean risk score."""
    return insights_df.agg(
        F.count("*").alias("insight_count"), F.avg("risk_score").alias("avg_risk_score")
    )


def orders_by_risk_level(insights_df: DataFrame) -> DataFrame:
    """Count insights with a non-null order id by risk level."""
    return insights_df.groupBy("risk_level").agg(
        F.count("order_id").alias("order_count")
    )
