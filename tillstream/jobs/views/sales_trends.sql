-- The newest version of each minute, channel, category and currency.
SELECT
    window_start,
    sales_channel,
    category,
    currency,
    max_by(order_count, batch_id) AS order_count,
    max_by(gross_sales, batch_id) AS gross_sales,
    max_by(avg_order_value, batch_id) AS avg_order_value,
    max_by(unique_customers, batch_id) AS unique_customers,
    max_by(anomaly_count, batch_id) AS anomaly_count
FROM {curated}.metric_updates
GROUP BY ALL
