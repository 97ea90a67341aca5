-- Every order with its latest decided verdict, and the part of the data in which that puts it.
SELECT
    order_id,
    CASE
        WHEN is_fraud IS NULL THEN 'unreviewed'
        WHEN reviewed_at < TIMESTAMPTZ '2025-03-27 00:00:00+00' THEN 'train'
        ELSE 'test'
    END AS data_split,
    is_fraud
FROM (SELECT DISTINCT order_id FROM sale_events WHERE order_id IS NOT NULL)
LEFT JOIN (
    FROM order_reviews
    WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY reviewed_at DESC, review_id DESC) = 1
) USING (order_id)
