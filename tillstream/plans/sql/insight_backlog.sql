SELECT
    timezone('UTC', event_timestamp)::DATE AS event_date,
    anomaly_reason,
    count(*) AS anomaly_count,
    count(*) FILTER (has_reason) AS explained_count,
    count(*) FILTER (has_order AND NOT has_reason) AS skipped_count,
    count(order_id) FILTER (NOT has_order) AS waiting_count,
    count(*) FILTER (order_id IS NULL) AS no_order_count
FROM (
    SELECT
        *,
        EXISTS (FROM anomaly_insights stored WHERE stored.order_id = found.order_id) AS has_order,
        EXISTS (
            FROM anomaly_insights stored
            WHERE stored.order_id = found.order_id AND stored.anomaly_reason IS NOT DISTINCT FROM found.anomaly_reason
        ) AS has_reason
    FROM ${anomaly_events} found
)
GROUP BY ALL
