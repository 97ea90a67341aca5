-- Where and how the main job stores each message, without the batch id.
SELECT
    topic, kafka_partition, kafka_offset, stored_in, order_id, event_timestamp,
    customer_email, category, sales_channel, currency, quantity, order_amount, anomaly_reason
FROM ${judged_messages}
