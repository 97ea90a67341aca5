SELECT
    TIMESTAMPTZ '2025-03-31 00:00:00+00' AS generated_at,
    printf(
        'In the last hour, the platform processed %d orders with total sales of %.2f. '
        || 'Average order value was %.2f. The top category was %s and the leading channel was %s. '
        || 'Detected anomaly count was %d.',
        total_orders, coalesce(total_sales, 0), coalesce(avg_order_value, 0),
        coalesce(top_category, 'n/a'), coalesce(top_channel, 'n/a'), anomaly_count
    ) AS business_summary,
    *
FROM (
    SELECT
        *,
        (SELECT category FROM ${top_category}) AS top_category,
        (SELECT sales_channel FROM ${top_channel}) AS top_channel
    FROM ${hourly_totals}
)
