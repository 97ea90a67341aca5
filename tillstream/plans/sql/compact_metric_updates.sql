WITH logged AS (
    SELECT
        timezone('UTC', window_start)::DATE AS metric_date,
        count(*) AS rows_before,
        sum(order_count)::BIGINT AS orders_before,
        sum(round(gross_sales * 100)) / 100 AS sales_before
    FROM metric_updates
    GROUP BY ALL
),
compacted AS (
    SELECT
        timezone('UTC', window_start)::DATE AS metric_date,
        count(*) AS rows_after,
        sum(order_count)::BIGINT AS orders_after,
        sum(cents) / 100 AS sales_after
    FROM ${metrics_in_cents}
    GROUP BY ALL
)
SELECT metric_date, rows_before, rows_after, orders_before, orders_after, sales_before, sales_after
FROM logged JOIN compacted USING (metric_date)
