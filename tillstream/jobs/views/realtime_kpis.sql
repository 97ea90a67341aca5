-- One row of figures for the last hour.
WITH recent AS (
{recent_metrics}
)
SELECT
    max(window_end) AS latest_window,
    sum(orders) AS orders_last_loaded_period,
    sum(cents) / 100 AS sales_last_loaded_period,
    avg(avg_order_value) AS avg_order_value,
    sum(anomalies) AS anomalies_last_loaded_period,
    try_divide(sum(cents) / 100, sum(orders)) AS weighted_avg_order_value
FROM recent
