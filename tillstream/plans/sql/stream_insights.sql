WITH flagged AS (FROM ${judged_messages} WHERE is_anomaly OR quality_status = 'invalid')
SELECT insight_id, order_id, anomaly_reason, risk_score, risk_level
FROM ${risk_of_flagged}
QUALIFY row_number() OVER (PARTITION BY insight_id ORDER BY kafka_timestamp, risk_score DESC) = 1
