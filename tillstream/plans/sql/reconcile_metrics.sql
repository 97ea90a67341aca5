WITH from_facts AS (
    SELECT
        date_trunc('minute', event_timestamp) AS window_start, sales_channel, category, currency,
        count(*) AS orders, sum(cents) AS cents
    FROM (SELECT DISTINCT * EXCLUDE (batch_id, ingestion_timestamp) FROM ${facts_in_cents})
    WHERE event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT
    coalesce(f.window_start, m.window_start) AS window_start,
    coalesce(f.sales_channel, m.sales_channel) AS sales_channel,
    coalesce(f.category, m.category) AS category,
    coalesce(f.currency, m.currency) AS currency,
    CASE
        WHEN m.window_start IS NULL THEN 'missing_in_metrics'
        WHEN f.window_start IS NULL THEN 'missing_in_facts'
        ELSE 'differs'
    END AS finding,
    f.orders AS fact_orders,
    m.order_count AS metric_orders,
    f.cents / 100 AS fact_sales,
    m.cents / 100 AS metric_sales
FROM from_facts f
FULL JOIN ${metrics_in_cents} m
    ON f.window_start = m.window_start
    AND f.sales_channel IS NOT DISTINCT FROM m.sales_channel
    AND f.category IS NOT DISTINCT FROM m.category
    AND f.currency IS NOT DISTINCT FROM m.currency
WHERE f.orders IS DISTINCT FROM m.order_count OR f.cents IS DISTINCT FROM m.cents
