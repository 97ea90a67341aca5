SELECT
    max(window_end) AS latest_window,
    sum(order_count)::BIGINT AS orders_last_loaded_period,
    sum(cents) / 100 AS sales_last_loaded_period,
    avg(avg_order_value) AS avg_order_value,
    sum(anomaly_count)::BIGINT AS anomalies_last_loaded_period,
    sum(cents) / 100 / nullif(sum(order_count), 0) AS weighted_avg_order_value
FROM ${last_hour_metrics}
