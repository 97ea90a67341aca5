-- Building block: exact minute metrics of a relation `judged`.
SELECT
    date_trunc('minute', event_timestamp) AS window_start,
    date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS window_end,
    sales_channel, category, currency,
    count(*) AS order_count,
    sum(cents) / 100 AS gross_sales,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers,
    count(*) FILTER (quantity >= 20 OR order_amount >= 5000) AS anomaly_count
FROM (SELECT *, round(order_amount * 100)::BIGINT AS cents FROM judged WHERE quality_status = 'valid')
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
