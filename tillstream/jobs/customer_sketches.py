"""Maintain a table of hourly customer sketches that roll up to longer periods without scanning the fact table."""

from datetime import date

from pyspark.sql.types import BinaryType, LongType, StringType, TimestampType

from tillstream.functions.times import utc_date
from tillstream.operators.sketches import build_customer_sketches
from tillstream.schemas import build_schema
from tillstream.sources.tables import Layout, LogTable, ServingTable

CUSTOMER_SKETCHES = Layout(
    "customer_sketches",
    build_schema(
        hour_start=TimestampType(),
        sales_channel=StringType(),
        order_count=LongType(),
        customers=BinaryType(),
    ),
    "event_date",
    "hour_start",
)


def store_customer_sketches(
    fact_table: LogTable, sketch_table: ServingTable, since: date | None = None
) -> None:
    """Rebuild the sketches for all dates, or only for UTC dates on or after `since`."""
    facts_df = fact_table.read(since)
    if since is not None:
        facts_df = facts_df.filter(utc_date("event_timestamp") >= since)
    sketch_table.replace(build_customer_sketches(facts_df))
