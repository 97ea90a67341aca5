WITH scored AS (SELECT * EXCLUDE (anomaly_explanation, recommended_action) FROM anomaly_insights)
SELECT insight_id, risk_level, anomaly_explanation, recommended_action FROM ${prose_of_scored}
