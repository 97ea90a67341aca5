"""Reporting views for dashboards and the metrics endpoint, with hourly and per-currency variants.

`as_of` is the reference time; None means the current time. The last-hour filter has no upper bound, so it includes
events from producers whose clocks run ahead. Amounts are summed without conversion unless grouped by currency.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import (
    average_money,
    format_money,
    from_cents,
    sum_cents,
    sum_money,
    sum_money_if,
    to_cents,
)
from tillstream.functions.text import fill_template, text_or_default
from tillstream.functions.times import HOUR, floor_time, as_timestamp_column, shift_time
from tillstream.operators.grouping import nulls_last, combine_single_rows
from tillstream.operators.metrics import (
    build_rollup_measures,
    get_latest_metrics,
    build_order_measures,
)
from tillstream.schemas import ANOMALY_COLUMNS
from tillstream.sources.workspace import materialize

# Template for the executive summary.
SUMMARY_TEMPLATE = (
    "In the last hour, the platform processed {total_orders} orders with total sales of {total_sales}. "
    "Average order value was {avg_order_value}. "
    "The top category was {top_category} and the leading channel was {top_channel}. "
    "Detected anomaly count was {anomaly_count}."
)
NO_LEADER = "n/a"

# Maps each ranked dimension to the output column for its top seller.
LEADER_COLUMNS = {"category": "top_category", "sales_channel": "top_channel"}
TOTAL_COLUMNS = ("total_orders", "total_sales", "avg_order_value", "anomaly_count")


def hours_before(as_of: datetime | None, hours: int = 1) -> Column:
    """Return the timestamp the given number of hours before `as_of`."""
    return shift_time(as_timestamp_column(as_of), -hours * HOUR)


def filter_last_hour(
    df: DataFrame, time_column: str, as_of: datetime | None = None
) -> DataFrame:
    """Return rows whose `time_column` is no earlier than one hour before `as_of`."""
    return df.filter(F.col(time_column) >= hours_before(as_of))


def sales_trends(updates: DataFrame) -> DataFrame:
    """Return the latest version of the one-minute metrics."""
    return get_latest_metrics(updates).drop("window_end", "batch_id")


def anomaly_events(
    facts: DataFrame, errors: DataFrame, columns: tuple[str, ...] = ANOMALY_COLUMNS
) -> DataFrame:
    """Union flagged facts with all rejected events, including those without a reason. Duplicates are kept."""
    return (
        facts.filter("is_anomaly").select(*columns).unionByName(errors.select(*columns))
    )


def insight_feed(insights: DataFrame) -> DataFrame:
    """Return insights for display, without the internal `insight_id`."""
    return insights.drop("insight_id")


def latest_insights(insights: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recently generated rows of the insight feed."""
    tiebreakers = (
        F.asc_nulls_last(name) for name in ("order_id", "anomaly_reason", "insight_id")
    )
    return insight_feed(
        insights.orderBy(F.desc("generated_at"), *tiebreakers).limit(limit)
    )


def realtime_kpis(updates: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return one row of KPIs for the one-minute windows that ended in the last hour; all null if there are none.

    `avg_order_value` weights each metric group equally; `weighted_avg_order_value` weights each order equally.
    """
    total_orders = F.sum("order_count")
    total_sales = sum_money("gross_sales")
    return _get_recent_metrics(updates, as_of).agg(
        F.max("window_end").alias("latest_window"),
        total_orders.alias("orders_last_loaded_period"),
        total_sales.alias("sales_last_loaded_period"),
        F.avg("avg_order_value").alias("avg_order_value"),
        F.sum("anomaly_count").alias("anomalies_last_loaded_period"),
        F.try_divide(total_sales, total_orders).alias("weighted_avg_order_value"),
    )


def hourly_totals(facts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Aggregate the last hour's facts into one row of `TOTAL_COLUMNS`."""
    return (
        filter_last_hour(facts, "event_timestamp", as_of)
        .agg(*build_order_measures())
        .toDF(*TOTAL_COLUMNS)
    )


def top_seller(
    updates: DataFrame, dimension: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the `dimension` value with the highest sales in the last hour, or no rows if nothing was sold."""
    sales = _get_recent_metrics(updates, as_of).groupBy(dimension).agg(_gross_sales())
    return sales.orderBy(F.desc("gross_sales"), F.asc_nulls_last(dimension)).limit(1)


def last_hour_leaders(updates: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Rank categories and channels by sales in the last hour, breaking ties by name."""
    rank_window = Window.partitionBy("dimension").orderBy(
        F.desc("gross_sales"), F.asc_nulls_last("member")
    )
    return _aggregate_sales_by_dimension(
        _get_recent_metrics(updates, as_of)
    ).withColumn("sales_rank", F.row_number().over(rank_window))


def totals_with_leaders(
    facts: DataFrame, updates: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return exactly one row for the last hour: `TOTAL_COLUMNS` from the facts and top sellers from the metrics."""
    leaders = _aggregate_sales_by_dimension(_get_recent_metrics(updates, as_of)).agg(
        *_build_leader_columns()
    )
    return combine_single_rows(hourly_totals(facts, as_of), leaders)


def business_summary(
    facts: DataFrame, updates: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return `totals_with_leaders` with a `generated_at` timestamp and a text summary."""
    summary_text = fill_template(
        SUMMARY_TEMPLATE,
        total_orders=F.col("total_orders").cast("string"),
        total_sales=format_money(F.zeroifnull("total_sales")),
        avg_order_value=format_money(F.zeroifnull("avg_order_value")),
        top_category=text_or_default("top_category", NO_LEADER),
        top_channel=text_or_default("top_channel", NO_LEADER),
        anomaly_count=F.col("anomaly_count").cast("string"),
    )
    return totals_with_leaders(facts, updates, as_of).select(
        as_timestamp_column(as_of).alias("generated_at"),
        summary_text.alias("business_summary"),
        "*",
    )


def last_hour_by_currency(facts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute the last hour's `TOTAL_COLUMNS` per currency, along with the previous hour's orders and sales."""
    is_recent = F.col("event_timestamp") >= hours_before(as_of)
    recent_cents = sum_cents(F.when(is_recent, F.col("order_amount")))
    return (
        facts.filter(F.col("event_timestamp") >= hours_before(as_of, 2))
        .groupBy("currency")
        .agg(
            F.count_if(is_recent).alias("total_orders"),
            sum_money_if(is_recent, "order_amount").alias("total_sales"),
            average_money(recent_cents, F.count_if(is_recent)).alias("avg_order_value"),
            F.count_if(is_recent & F.col("is_anomaly")).alias("anomaly_count"),
            F.count_if(~is_recent).alias("previous_orders"),
            sum_money_if(~is_recent, "order_amount").alias("previous_sales"),
        )
    )


def hourly_summary_history(facts: DataFrame) -> DataFrame:
    """Compute `TOTAL_COLUMNS`, top sellers and the hour-over-hour sales change for each hour with facts."""
    timestamped_facts = facts.filter(F.col("event_timestamp").isNotNull())
    aggregated = timestamped_facts.groupBy(
        floor_time("event_timestamp", HOUR).alias("hour_start"), *LEADER_COLUMNS
    ).agg(*build_order_measures())
    hourly_metrics = materialize(aggregated, "hourly-cells")

    totals = (
        hourly_metrics.groupBy("hour_start")
        .agg(*build_rollup_measures())
        .toDF("hour_start", *TOTAL_COLUMNS)
    )
    leaders = (
        _aggregate_sales_by_dimension(hourly_metrics, "hour_start")
        .groupBy("hour_start")
        .agg(*_build_leader_columns())
    )
    previous_sales = totals.select(shift_time("hour_start", HOUR), "total_sales").toDF(
        "hour_start", "earlier_sales"
    )
    sales_change = from_cents(
        to_cents("total_sales") - to_cents(F.zeroifnull("earlier_sales"))
    )
    return (
        totals.join(leaders, "hour_start")
        .join(previous_sales, "hour_start", "left")
        .withColumn("sales_change", sales_change)
        .drop("earlier_sales")
    )


def _get_recent_metrics(updates: DataFrame, as_of: datetime | None) -> DataFrame:
    # All versions of a group have the same window, so the filter can be pushed down to the scan.
    return get_latest_metrics(filter_last_hour(updates, "window_end", as_of))


def _aggregate_sales_by_dimension(metrics: DataFrame, *group_keys: str) -> DataFrame:
    unpivoted = metrics.unpivot(
        [*group_keys, "gross_sales"], list(LEADER_COLUMNS), "dimension", "member"
    )
    return unpivoted.groupBy(*group_keys, "dimension", "member").agg(_gross_sales())


def _gross_sales() -> Column:
    return sum_money("gross_sales").alias("gross_sales")


def _build_leader_columns() -> list[Column]:
    dimension = F.col("dimension")
    sort_key = F.struct(-F.col("gross_sales"), nulls_last("member"))
    return [
        F.min_by("member", F.when(dimension == dimension_name, sort_key)).alias(alias)
        for dimension_name, alias in LEADER_COLUMNS.items()
    ]
