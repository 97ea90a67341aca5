SELECT
    delivery, window_start, sales_channel, category, currency,
    (sum(count(*)) OVER so_far)::BIGINT AS order_count,
    sum(sum(cents)) OVER so_far / 100 AS gross_sales
FROM ${delivered_orders}
WHERE is_kept
GROUP BY delivery, window_start, sales_channel, category, currency
WINDOW so_far AS (PARTITION BY window_start, sales_channel, category, currency ORDER BY delivery)
