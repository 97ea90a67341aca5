SELECT
    count(*) AS total_orders,
    sum(cents) / 100 AS total_sales,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_order_value,
    count(*) FILTER (is_anomaly) AS anomaly_count
FROM ${facts_in_cents}
WHERE event_timestamp >= TIMESTAMPTZ '2025-03-30 23:00:00+00'
