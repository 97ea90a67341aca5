-- Each message with its 17 fields. A value of the wrong JSON type is null.
WITH texts AS (SELECT *, try(decode(message_value)) AS text FROM sale_messages),
objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
    FROM texts
)
SELECT
    topic, kafka_partition, kafka_offset, kafka_timestamp,
    body ->> 'event_id' AS event_id,
    body ->> 'event_time' AS event_time,
    body ->> 'order_id' AS order_id,
    body ->> 'customer_id' AS customer_id,
    body ->> 'customer_email' AS customer_email,
    body ->> 'product_id' AS product_id,
    body ->> 'category' AS category,
    CASE WHEN json_type(body, 'quantity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> 'quantity' AS INTEGER) END AS quantity,
    CASE WHEN json_type(body, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(body ->> 'unit_price' AS DOUBLE) END AS unit_price,
    CASE WHEN json_type(body, 'order_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(body ->> 'order_amount' AS DOUBLE) END AS order_amount,
    body ->> 'currency' AS currency,
    body ->> 'payment_method' AS payment_method,
    body ->> 'sales_channel' AS sales_channel,
    body ->> 'store_region' AS store_region,
    body ->> 'ip_address' AS ip_address,
    CASE WHEN json_type(body, 'is_test_event') = 'BOOLEAN'
        THEN (body ->> 'is_test_event') = 'true' END AS is_test_event,
    body ->> 'source_system' AS source_system
FROM objects
