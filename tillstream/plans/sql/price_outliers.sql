SELECT
    event_id, order_id, product_id, unit_price,
    middle / 100 AS median_price, if(cents >= 5 * middle, 'high', 'low') AS direction
FROM (
    SELECT
        *,
        round(unit_price * 100) AS cents,
        median(cents) OVER (PARTITION BY product_id) AS middle,
        count(*) OVER (PARTITION BY product_id) AS prices
    FROM sale_events
    WHERE product_id IS NOT NULL AND isfinite(unit_price) AND unit_price > 0
)
WHERE prices >= 3 AND (cents >= 5 * middle OR 5 * cents <= middle)
