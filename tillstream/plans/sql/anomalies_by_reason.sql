SELECT anomaly_reason, count(*) AS anomaly_count FROM ${anomaly_events} GROUP BY ALL
