WITH flagged AS (FROM ${judged_events} WHERE is_anomaly OR quality_status = 'invalid')
SELECT insight_id, event_id, order_id, quantity, order_amount, anomaly_reason, risk_score, risk_level
FROM ${risk_of_flagged}
