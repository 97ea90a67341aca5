-- Building block: the rows of a relation `sent`, with their time, checks, status and both kinds of reason.
SELECT
    *,
    CASE
        WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(event_time || 'Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(event_time AS TIMESTAMPTZ)
    END AS event_timestamp,
    round(quantity * unit_price, 2) AS computed_order_amount,
    quantity > 0 AS is_valid_quantity,
    order_amount > 0 AND order_amount <= 10000 AS is_valid_amount,
    abs(order_amount - computed_order_amount) <= 0.05::DOUBLE AS is_amount_consistent,
    if(is_valid_quantity AND is_valid_amount AND is_amount_consistent, 'valid', 'invalid') AS quality_status,
    CASE
        WHEN quantity <= 0 THEN 'non_positive_quantity'
        WHEN quantity >= 20 THEN 'unusually_high_quantity'
        WHEN order_amount >= 5000 THEN 'high_value_order'
        WHEN NOT is_amount_consistent THEN 'amount_mismatch'
    END AS anomaly_reason,
    anomaly_reason IS NOT NULL AS is_anomaly,
    CASE
        WHEN quantity >= 20 THEN 'unusually_high_quantity'
        WHEN order_amount >= 5000 THEN 'high_value_order'
        WHEN quality_status = 'invalid' THEN 'quality_rule_failed'
    END AS coarse_reason,
    if(quality_status = 'valid', 'facts', 'errors') AS stored_in
FROM sent
