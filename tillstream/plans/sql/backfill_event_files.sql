SELECT
    stored_in,
    timezone('UTC', event_timestamp)::DATE AS event_date,
    count(*) AS row_count,
    count(*) FILTER (is_anomaly) AS anomaly_count,
    sum(round(order_amount * 100)) FILTER (stored_in = 'facts') / 100 AS gross_sales
FROM ${judged_events}
GROUP BY ALL
