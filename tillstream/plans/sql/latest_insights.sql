SELECT * EXCLUDE (insight_id)
FROM anomaly_insights
ORDER BY generated_at DESC, order_id NULLS LAST, anomaly_reason NULLS LAST, insight_id
LIMIT 20
