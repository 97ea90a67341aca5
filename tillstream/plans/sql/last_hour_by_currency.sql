SELECT
    currency,
    count(*) FILTER (is_recent) AS total_orders,
    coalesce(sum(cents) FILTER (is_recent), 0) / 100 AS total_sales,
    (2 * sum(cents) FILTER (is_recent) + total_orders) // (2 * total_orders) / 100 AS avg_order_value,
    count(*) FILTER (is_recent AND is_anomaly) AS anomaly_count,
    count(*) FILTER (NOT is_recent) AS previous_orders,
    coalesce(sum(cents) FILTER (NOT is_recent), 0) / 100 AS previous_sales
FROM (SELECT *, event_timestamp >= TIMESTAMPTZ '2025-03-30 23:00:00+00' AS is_recent FROM ${facts_in_cents})
WHERE event_timestamp >= TIMESTAMPTZ '2025-03-30 22:00:00+00'
GROUP BY currency
