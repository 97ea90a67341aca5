SELECT * EXCLUDE (insight_id) FROM anomaly_insights
