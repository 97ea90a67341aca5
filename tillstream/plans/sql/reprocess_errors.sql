SELECT
    topic, kafka_partition, kafka_offset, order_id, quantity, order_amount,
    CASE
        WHEN quantity >= 20 THEN 'unusually_high_quantity'
        WHEN order_amount >= 5000 THEN 'high_value_order'
    END AS anomaly_reason
FROM error_events ANTI JOIN fact_events USING (topic, kafka_partition, kafka_offset)
WHERE quantity > 0 AND order_amount > 0 AND order_amount <= 25000
    AND abs(order_amount - round(quantity * unit_price, 2)) <= 0.05::DOUBLE
QUALIFY row_number() OVER (
    PARTITION BY topic, kafka_partition, kafka_offset ORDER BY batch_id, order_amount, quantity, order_id NULLS LAST
) = 1
