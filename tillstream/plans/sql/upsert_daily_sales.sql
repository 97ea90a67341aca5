SELECT
    timezone('UTC', event_timestamp)::DATE AS event_date, store_region, sales_channel, currency,
    count(*) AS order_count,
    sum(cents) / 100 AS gross_sales,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_order_value,
    count(*) FILTER (is_anomaly) AS anomaly_count
FROM ${facts_in_cents}
GROUP BY ALL
