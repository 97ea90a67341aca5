-- Building block: the rows of a relation `scored`, with their explanation and action.
SELECT
    *,
    printf(
        'Order %s was flagged for %s. The transaction came through the %s channel in the %s category, '
        || 'with quantity %s and order amount %s. '
        || 'The event is classified as %s risk based on transaction size and data quality signals.',
        coalesce(order_id, 'None'),
        coalesce(nullif(anomaly_reason, ''), 'unknown anomaly'),
        coalesce(sales_channel, 'None'),
        coalesce(category, 'None'),
        coalesce(quantity::VARCHAR, 'None'),
        coalesce(order_amount::DECIMAL(38, 2)::VARCHAR, 'None'),
        risk_level
    ) AS anomaly_explanation,
    CASE risk_level
        WHEN 'HIGH'
            THEN 'Review immediately, verify customer/order details, and confirm this is not fraud or test data.'
        WHEN 'MEDIUM'
            THEN 'Review in the next operations cycle and compare against recent customer/category behavior.'
        ELSE 'Monitor trend volume; no immediate action required unless similar events increase.'
    END AS recommended_action
FROM scored
