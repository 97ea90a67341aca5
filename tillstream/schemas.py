"""Schemas for events, messages and stored tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A single-product order as emitted by the producer.
SALE_EVENT_SCHEMA = build_schema(
    event_id=StringType(),
    event_time=StringType(),
    order_id=StringType(),
    customer_id=StringType(),
    customer_email=StringType(),
    product_id=StringType(),
    category=StringType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    order_amount=DoubleType(),
    currency=StringType(),
    payment_method=StringType(),
    sales_channel=StringType(),
    store_region=StringType(),
    ip_address=StringType(),
    is_test_event=BooleanType(),
    source_system=StringType(),
)

# A topic message: a JSON-encoded event keyed by order, with its topic, partition, offset and arrival timestamp.
MESSAGE_SCHEMA = build_schema(
    message_key=BinaryType(),
    message_value=BinaryType(),
    topic=StringType(),
    kafka_partition=IntegerType(),
    kafka_offset=LongType(),
    kafka_timestamp=TimestampType(),
)

# A fact or error table row: event fields, validation results, Kafka metadata and the ingestion batch ID.
STORED_EVENT_SCHEMA = build_schema(
    event_id=StringType(),
    event_time=StringType(),
    event_timestamp=TimestampType(),
    ingestion_timestamp=TimestampType(),
    order_id=StringType(),
    customer_id=StringType(),
    customer_email=StringType(),
    product_id=StringType(),
    category=StringType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    order_amount=DoubleType(),
    computed_order_amount=DoubleType(),
    currency=StringType(),
    payment_method=StringType(),
    sales_channel=StringType(),
    store_region=StringType(),
    ip_address=StringType(),
    is_test_event=BooleanType(),
    source_system=StringType(),
    is_valid_quantity=BooleanType(),
    is_valid_amount=BooleanType(),
    is_amount_consistent=BooleanType(),
    quality_status=StringType(),
    anomaly_reason=StringType(),
    is_anomaly=BooleanType(),
    topic=StringType(),
    kafka_partition=IntegerType(),
    kafka_offset=LongType(),
    kafka_timestamp=TimestampType(),
    batch_id=LongType(),
)

# Running totals per minute, channel, category and currency as of a given batch.
METRIC_UPDATE_SCHEMA = build_schema(
    window_start=TimestampType(),
    window_end=TimestampType(),
    sales_channel=StringType(),
    category=StringType(),
    currency=StringType(),
    order_count=LongType(),
    gross_sales=DoubleType(),
    avg_order_value=DoubleType(),
    unique_customers=LongType(),
    anomaly_count=LongType(),
    batch_id=LongType(),
)

# An anomaly with its risk score and explanation.
INSIGHT_SCHEMA = build_schema(
    insight_id=StringType(),
    generated_at=TimestampType(),
    event_timestamp=TimestampType(),
    order_id=StringType(),
    customer_id=StringType(),
    product_id=StringType(),
    category=StringType(),
    quantity=IntegerType(),
    order_amount=DoubleType(),
    currency=StringType(),
    sales_channel=StringType(),
    anomaly_reason=StringType(),
    risk_score=IntegerType(),
    risk_level=StringType(),
    anomaly_explanation=StringType(),
    recommended_action=StringType(),
    model_provider=StringType(),
)

# An analyst's fraud review of an order; `is_fraud` is null while the decision is pending.
ORDER_REVIEW_SCHEMA = build_schema(
    review_id=LongType(),
    order_id=StringType(),
    reviewed_at=TimestampType(),
    is_fraud=BooleanType(),
)

MESSAGE_ID_COLUMNS = ("topic", "kafka_partition", "kafka_offset")
LINEAGE_COLUMNS = (*MESSAGE_ID_COLUMNS, "kafka_timestamp")
SLICER_COLUMNS = ("sales_channel", "category", "currency")
METRIC_GROUP_KEYS = ("window_start", *SLICER_COLUMNS)
ANOMALY_COLUMNS = (
    "event_timestamp",
    "order_id",
    "customer_id",
    "product_id",
    "category",
    "quantity",
    "order_amount",
    "currency",
    "sales_channel",
    "anomaly_reason",
)
