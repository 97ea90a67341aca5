"""Detect bursts of closely spaced orders per customer using gap-based sessionization."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import sum_money
from tillstream.functions.times import MINUTE, floor_time, shift_time, utc_date

BURST_GAP = 10 * MINUTE
MIN_ORDERS = 3


def aggregate_order_slots(facts_df: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Aggregate each customer's orders into slots (tumbling windows) of length `gap`.

    All orders in a slot belong to the same burst. Slots can be aggregated in any order and in any task, and
    they bound the number of rows per day even for hot keys such as shared accounts.
    """
    return (
        facts_df.filter(
            F.col("event_timestamp").isNotNull() & (F.col("customer_id") != "")
        )
        .groupBy("customer_id", floor_time("event_timestamp", gap).alias("slot_start"))
        .agg(
            F.min("event_timestamp").alias("first_time"),
            F.max("event_timestamp").alias("last_time"),
            F.count("*").alias("order_count"),
            sum_money("order_amount").alias("gross_sales"),
        )
        .drop("slot_start")
    )


def find_daily_bursts(
    slots_df: DataFrame, gap: timedelta = BURST_GAP, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Sessionize slots within each UTC day, allowing at most `gap` between orders.

    Keeps sessions that have at least `min_orders` orders or may continue across midnight.
    """
    sessions_df = _merge_intervals(
        slots_df.withColumn("day", utc_date("first_time")), ["customer_id", "day"], gap
    )
    return sessions_df.filter(
        (F.col("order_count") >= min_orders) | _is_near_midnight(gap)
    )


def merge_daily_bursts(
    daily_bursts_df: DataFrame, gap: timedelta = BURST_GAP, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Merge the output of `find_daily_bursts` into maximal bursts of at least `min_orders` orders.

    Only sessions near midnight need to be merged.
    """
    merged_df = _merge_intervals(
        daily_bursts_df.filter(_is_near_midnight(gap)), ["customer_id"], gap
    )
    return (
        daily_bursts_df.filter(~_is_near_midnight(gap))
        .unionByName(merged_df)
        .filter(F.col("order_count") >= min_orders)
    )


def _is_near_midnight(gap: timedelta) -> Column:
    return utc_date(shift_time("first_time", -gap)) != utc_date(
        shift_time("last_time", gap)
    )


def _merge_intervals(
    intervals_df: DataFrame, keys: list[str], gap: timedelta
) -> DataFrame:
    """Merge intervals that overlap or are at most `gap` apart."""
    window = Window.partitionBy(*keys).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.when(
        F.col("first_time") <= shift_time(max_previous_end, gap), 0
    ).otherwise(1)
    sessionized_df = intervals_df.withColumn("opens_run", is_session_start).withColumn(
        "run", F.sum("opens_run").over(window)
    )
    agg_exprs = {
        "first_time": F.min("first_time"),
        "last_time": F.max("last_time"),
        "order_count": F.sum("order_count"),
        "gross_sales": sum_money("gross_sales"),
    }
    sessions_df = sessionized_df.groupBy(*keys, "run").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return sessions_df.select("customer_id", *agg_exprs)
