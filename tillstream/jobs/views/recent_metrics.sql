-- Shared by the last-hour views: the newest version of each group whose minute ended in the last hour.
SELECT
    window_end,
    sales_channel,
    category,
    currency,
    max_by(order_count, batch_id) AS orders,
    floor(max_by(gross_sales, batch_id) * 100 + 0.5D) AS cents,
    max_by(avg_order_value, batch_id) AS avg_order_value,
    max_by(anomaly_count, batch_id) AS anomalies
FROM {curated}.metric_updates
WHERE metric_date >= {first_day} AND window_end >= {now} - INTERVAL 1 HOUR
GROUP BY ALL
