SELECT
    a.event_timestamp, a.order_id, a.customer_id, a.category, a.currency, a.order_amount,
    customer_orders, customer_avg_amount, category_orders, category_avg_amount
FROM ${anomaly_events} a,
LATERAL (
    SELECT count(*) AS customer_orders, avg(f.order_amount) AS customer_avg_amount
    FROM fact_events f
    WHERE f.customer_id = a.customer_id AND f.currency = a.currency
        AND epoch_us(a.event_timestamp) - epoch_us(f.event_timestamp) BETWEEN 1 AND 7 * 86400e6
),
LATERAL (
    SELECT count(*) AS category_orders, avg(f.order_amount) AS category_avg_amount
    FROM fact_events f
    WHERE f.category = a.category AND f.currency = a.currency
        AND epoch_us(a.event_timestamp) - epoch_us(f.event_timestamp) BETWEEN 1 AND 3600e6
)
