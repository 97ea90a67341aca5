SELECT
    grouping(sales_channel) = 1 AS all_channels,
    grouping(category) = 1 AS all_categories,
    grouping(currency) = 1 AS all_currencies,
    sales_channel, category, currency,
    sum(order_count)::BIGINT AS order_count,
    sum(cents) / 100 AS gross_sales,
    (2 * sum(cents) + sum(order_count)) // nullif(2 * sum(order_count), 0) / 100 AS avg_order_value,
    sum(anomaly_count)::BIGINT AS anomaly_count
FROM ${metrics_in_cents}
GROUP BY CUBE (sales_channel, category, currency)
HAVING count(*) > 0
