"""Streaming detection of per-customer order bursts from fact events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tillstream.functions.times import utc_date
from tillstream.operators.bursts import (
    find_daily_bursts,
    aggregate_order_slots,
    merge_daily_bursts,
)
from tillstream.schemas import build_schema
from tillstream.sources.tables import Layout, get_date_partition_values
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.runner import MicroBatch, StreamOptions, start_foreach_batch

_ORDER_RUN_SCHEMA = build_schema(
    customer_id=StringType(),
    first_time=TimestampType(),
    last_time=TimestampType(),
    order_count=LongType(),
    gross_sales=DoubleType(),
)
ORDER_SLOTS = Layout("order_slots", _ORDER_RUN_SCHEMA, "slot_date", "first_time")
DAY_BURSTS = Layout("day_bursts", _ORDER_RUN_SCHEMA, "burst_date", "first_time")


def start_order_bursts(
    facts: DataFrame, tables: Warehouse, options: StreamOptions
) -> list[StreamingQuery]:
    """Append each batch's order slots and recompute bursts for the affected customers and days.

    A session window would have to drop late rows or keep unbounded state. Slots can be merged in any order, so
    late rows are never dropped, and each batch reads only the date partitions it affects.
    """
    slots_table = tables.log(ORDER_SLOTS)
    bursts_table = tables.serving(DAY_BURSTS)
    bursts_table.create()
    day = utc_date("first_time")

    def recompute_bursts(stored: DataFrame, new_slots: DataFrame) -> DataFrame:
        keys = new_slots.select(
            F.col("customer_id").alias("touched_customer"), day.alias("touched_day")
        ).distinct()
        matches_key = (F.col("customer_id") == F.col("touched_customer")) & (
            day == F.col("touched_day")
        )
        slots = slots_table.read_days(get_date_partition_values(new_slots, day)).join(
            keys, matches_key, "semi"
        )
        return stored.join(keys, matches_key, "anti").unionByName(
            find_daily_bursts(slots)
        )

    def write_batch(batch: MicroBatch) -> None:
        new_slots = aggregate_order_slots(batch.rows).persist()
        try:
            slots_table.append(new_slots, batch.load_id)
            bursts_table.merge(new_slots, recompute_bursts)
        finally:
            new_slots.unpersist()

    return [start_foreach_batch(facts, "order_bursts", write_batch, options)]


def current_bursts(tables: Warehouse) -> DataFrame:
    """Return the bursts detected by the stream so far."""
    return merge_daily_bursts(tables.serving(DAY_BURSTS).read())
