SELECT
    *,
    row_number() OVER (PARTITION BY dimension ORDER BY gross_sales DESC, member NULLS LAST)::INTEGER AS sales_rank
FROM (
    SELECT 'category' AS dimension, category AS member, sum(cents) / 100 AS gross_sales
    FROM ${last_hour_metrics} GROUP BY category
    UNION ALL
    SELECT 'sales_channel', sales_channel, sum(cents) / 100
    FROM ${last_hour_metrics} GROUP BY sales_channel
)
