SELECT quality_status, anomaly_reason, coarse_reason, count(*) AS event_count FROM ${judged_events} GROUP BY ALL
