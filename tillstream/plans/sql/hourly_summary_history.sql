WITH timed AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, event_timestamp) AS hour_start
    FROM ${facts_in_cents}
    WHERE event_timestamp IS NOT NULL
),
hours AS (
    SELECT hour_start, count(*) AS orders, sum(cents) AS total, count(*) FILTER (is_anomaly) AS anomalies
    FROM timed
    GROUP BY ALL
)
SELECT
    hour_start,
    orders AS total_orders,
    total / 100 AS total_sales,
    (2 * total + orders) // (2 * orders) / 100 AS avg_order_value,
    anomalies AS anomaly_count,
    (
        SELECT category FROM timed WHERE timed.hour_start = this.hour_start
        GROUP BY 1 ORDER BY sum(cents) DESC, 1 NULLS LAST LIMIT 1
    ) AS top_category,
    (
        SELECT sales_channel FROM timed WHERE timed.hour_start = this.hour_start
        GROUP BY 1 ORDER BY sum(cents) DESC, 1 NULLS LAST LIMIT 1
    ) AS top_channel,
    (total - coalesce((SELECT total FROM hours WHERE hour_start = this.hour_start - INTERVAL 1 HOUR), 0)) / 100
        AS sales_change
FROM hours this
