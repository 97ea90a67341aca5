SELECT
    event_id, order_id, event_timestamp, customer_email, category, sales_channel, currency,
    computed_order_amount, is_valid_quantity, is_valid_amount, is_amount_consistent,
    quality_status, anomaly_reason, is_anomaly
FROM ${judged_events}
