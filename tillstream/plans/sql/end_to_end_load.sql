SELECT
    count(*) FILTER (is_fact) AS fact_rows,
    count(*) FILTER (NOT is_fact) AS error_rows,
    count(event_timestamp) FILTER (is_fact) AS metric_orders,
    coalesce(sum(round(order_amount * 100)) FILTER (is_fact AND event_timestamp IS NOT NULL), 0) / 100
        AS metric_sales,
    count(*) FILTER (is_anomaly OR NOT is_fact) AS anomaly_rows,
    count(DISTINCT (coalesce(order_id, 'None'), coalesce(anomaly_reason, 'None')))
        FILTER (is_anomaly OR NOT is_fact) AS insight_rows
FROM (SELECT *, stored_in = 'facts' AS is_fact FROM ${judged_messages})
