"""Row and DataFrame factories for tests. All customers, emails and addresses are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream import schemas

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)


def time_from_noon(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(**offset)


def event(amount: float | None = 20.0, time: datetime = NOON, **fields) -> dict:
    """Build a valid single-item sale event, with `fields` overriding the defaults."""
    defaults = {
        "event_id": "E1",
        "event_time": time.isoformat(),
        "order_id": "O1",
        "customer_id": "C1",
        "customer_email": "someone@shop.example",
        "product_id": "P1",
        "category": "toys",
        "quantity": 1,
        "unit_price": amount,
        "order_amount": amount,
        "currency": "USD",
        "payment_method": "card",
        "sales_channel": "web",
        "store_region": "R1",
        "ip_address": "192.0.2.1",
        "is_test_event": False,
        "source_system": "till",
    }
    return defaults | fields


def make_message(
    offset: int,
    payload: dict | str | bytes | None,
    arrival_time: datetime = NOON,
    **fields,
) -> dict:
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    value = payload.encode() if isinstance(payload, str) else payload
    kafka_metadata = {
        "topic": "sales",
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_timestamp": arrival_time,
    }
    return {"message_value": value} | kafka_metadata | fields


def fact(
    offset: int = 0, amount: float = 20.0, time: datetime | None = NOON, **fields
) -> dict:
    derived_fields = {
        "event_timestamp": time,
        "ingestion_timestamp": NOON,
        "computed_order_amount": amount,
        "is_valid_quantity": True,
        "is_valid_amount": True,
        "is_amount_consistent": True,
        "quality_status": "valid",
        "is_anomaly": fields.get("anomaly_reason") is not None,
        "batch_id": 0,
    }
    return event(amount) | make_message(offset, None) | derived_fields | fields


def error(
    offset: int = 0, amount: float = 20_000.0, time: datetime | None = NOON, **fields
) -> dict:
    return fact(
        offset,
        amount,
        time,
        **({"quality_status": "invalid", "is_valid_amount": False} | fields),
    )


def make_metric_update(
    batch_id: int, orders: int, sales: float, start_time: datetime = NOON, **fields
) -> dict:
    defaults = {
        "window_start": start_time,
        "window_end": start_time + timedelta(minutes=1),
        "sales_channel": "web",
        "category": "toys",
        "currency": "USD",
        "order_count": orders,
        "gross_sales": sales,
        "avg_order_value": round(sales / max(orders, 1), 2),
        "unique_customers": 1,
        "anomaly_count": 0,
        "batch_id": batch_id,
    }
    return defaults | fields


def make_insight(insight_id: str, **fields) -> dict:
    defaults = {
        "insight_id": insight_id,
        "generated_at": NOON,
        "risk_score": 35,
        "risk_level": "LOW",
        "anomaly_explanation": "old words",
        "recommended_action": "old advice",
        "model_provider": "pilot",
    }
    return defaults | fields


def create_df(schema: StructType, rows) -> DataFrame:
    """Create a DataFrame with the given schema. Missing keys become null and extra keys are ignored."""
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
    return SparkSession.getActiveSession().createDataFrame(table, schema)


def events(*rows: dict) -> DataFrame:
    return create_df(schemas.SALE_EVENT_SCHEMA, rows)


def messages_df(*rows: dict) -> DataFrame:
    return create_df(schemas.MESSAGE_SCHEMA, rows)


def stored_events_df(*rows: dict) -> DataFrame:
    return create_df(schemas.STORED_EVENT_SCHEMA, rows)


def metric_updates_df(*rows: dict) -> DataFrame:
    return create_df(schemas.METRIC_UPDATE_SCHEMA, rows)


def insights(*rows: dict) -> DataFrame:
    return create_df(schemas.INSIGHT_SCHEMA, rows)


def reviews(*verdicts: tuple[str, datetime, bool | None]) -> DataFrame:
    columns = schemas.ORDER_REVIEW_SCHEMA.names
    rows = (
        dict(zip(columns, (index, *verdict), strict=True))
        for index, verdict in enumerate(verdicts)
    )
    return create_df(schemas.ORDER_REVIEW_SCHEMA, rows)
