SELECT
    window_start,
    count(*) AS fact_orders,
    sum(cents) / 100 AS fact_sales,
    count(*) FILTER (is_kept) AS metric_orders,
    coalesce(sum(cents) FILTER (is_kept), 0) / 100 AS metric_sales
FROM ${delivered_orders}
GROUP BY ALL
