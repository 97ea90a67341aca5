WITH sent AS ${parse_messages}
SELECT
    event_id, order_id, event_timestamp, lower(trim(customer_email, ' ')) AS customer_email,
    category, sales_channel, quantity, order_amount, quality_status,
    coarse_reason AS anomaly_reason, coarse_reason IS NOT NULL AS is_anomaly
FROM ${verdicts_on_sent}
