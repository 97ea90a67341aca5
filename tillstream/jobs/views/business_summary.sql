-- One row: the last hour's totals from the facts, its leaders from the metrics, and both in words.
WITH recent AS (
{recent_metrics}
),
totals AS (
    SELECT count(*) AS orders, sum(floor(order_amount * 100 + 0.5D)) AS cents, count_if(is_anomaly) AS anomalies
    FROM {curated}.fact_events
    WHERE event_date >= {first_day} AND event_timestamp >= {now} - INTERVAL 1 HOUR
),
figures AS (
    SELECT
        orders AS total_orders,
        cents / 100 AS total_sales,
        (cents + orders DIV 2) DIV nullif(orders, 0) / 100 AS avg_order_value,
        anomalies AS anomaly_count,
        (SELECT category FROM recent GROUP BY 1 ORDER BY sum(cents) DESC, 1 NULLS LAST LIMIT 1) AS top_category,
        (SELECT sales_channel FROM recent GROUP BY 1 ORDER BY sum(cents) DESC, 1 NULLS LAST LIMIT 1) AS top_channel
    FROM totals
)
SELECT
    {now} AS generated_at,
    format_string(
        '{summary_format}',
        total_orders,
        coalesce(total_sales, 0),
        coalesce(avg_order_value, 0),
        coalesce(top_category, '{no_leader}'),
        coalesce(top_channel, '{no_leader}'),
        anomaly_count
    ) AS business_summary,
    *
FROM figures
