FROM ${anomaly_events} ANTI JOIN anomaly_insights USING (order_id)
