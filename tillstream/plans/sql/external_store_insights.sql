WITH flagged AS (
    SELECT *, if(kafka_timestamp < TIMESTAMPTZ '2025-03-30 21:00:30+00', 1, 2) AS delivery
    FROM ${judged_messages}
    WHERE is_anomaly OR quality_status = 'invalid'
    QUALIFY order_id IS NULL OR delivery = min(delivery) OVER (PARTITION BY order_id)
)
SELECT insight_id, order_id, anomaly_reason, delivery
FROM ${risk_of_flagged}
QUALIFY row_number() OVER (
    PARTITION BY insight_id ORDER BY delivery, event_timestamp DESC NULLS LAST, risk_score DESC
) = 1
