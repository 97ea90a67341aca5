-- The insights that an unlimited run of the insight job inserts, without prose and time of generation.
WITH flagged AS ${unexplained_anomalies}
SELECT insight_id, order_id, anomaly_reason, event_timestamp, risk_score, risk_level
FROM ${risk_of_flagged} ANTI JOIN anomaly_insights USING (insight_id)
QUALIFY row_number() OVER (PARTITION BY insight_id ORDER BY event_timestamp DESC NULLS LAST, risk_score DESC) = 1
