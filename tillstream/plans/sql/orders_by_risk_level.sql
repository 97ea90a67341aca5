SELECT risk_level, count(order_id) AS order_count FROM anomaly_insights GROUP BY ALL
