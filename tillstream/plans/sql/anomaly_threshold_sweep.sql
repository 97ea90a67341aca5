WITH verdicts AS ${order_verdicts},
limits AS (
    SELECT quantity_limit, unnest([1000, 2500, 5000, 7500]) AS amount_limit
    FROM unnest([10, 20, 30, 50]) AS quantities (quantity_limit)
),
flagged AS (
    SELECT DISTINCT quantity_limit, amount_limit, order_id
    FROM limits LEFT JOIN sale_events ON quantity >= quantity_limit OR order_amount >= amount_limit
)
SELECT
    quantity_limit,
    amount_limit,
    count(order_id) AS flagged_orders,
    count(is_fraud) AS reviewed_orders,
    count(*) FILTER (is_fraud) AS fraud_orders,
    fraud_orders / nullif(reviewed_orders, 0) AS fraud_precision,
    fraud_orders / nullif((SELECT count(*) FROM verdicts WHERE is_fraud), 0) AS fraud_recall
FROM flagged LEFT JOIN verdicts USING (order_id)
GROUP BY quantity_limit, amount_limit
