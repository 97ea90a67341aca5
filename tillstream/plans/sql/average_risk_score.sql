SELECT count(*) AS insight_count, avg(risk_score) AS avg_risk_score FROM anomaly_insights
