FROM ${pending_insights}
ORDER BY event_timestamp DESC NULLS LAST, order_id NULLS LAST, anomaly_reason NULLS LAST
LIMIT 100
