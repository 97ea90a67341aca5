SELECT
    sum(cents) / 100 AS gross_sales,
    sum(order_count)::BIGINT AS order_count,
    (2 * sum(cents) + sum(order_count)) // nullif(2 * sum(order_count), 0) / 100 AS avg_order_value,
    sum(anomaly_count)::BIGINT AS anomaly_count
FROM ${metrics_in_cents}
WHERE currency = 'USD'
    AND sales_channel IN ('web', 'mobile')
    AND category IN ('audio', 'kitchen', 'footwear', 'toys')
