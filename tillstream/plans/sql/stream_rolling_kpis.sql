SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    currency,
    count(*) AS order_count,
    sum(cents) / 100 AS gross_sales,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_order_value,
    count(*) FILTER (is_anomaly) AS anomaly_count
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, event_timestamp) - to_minutes(unnest(range(0, 60, 5))) AS window_start
    FROM ${facts_in_cents}
    WHERE event_timestamp IS NOT NULL
)
GROUP BY ALL
