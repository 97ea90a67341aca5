-- Flagged facts and every rejected event.
SELECT {anomaly_columns} FROM {curated}.fact_events WHERE is_anomaly
UNION ALL
SELECT {anomaly_columns} FROM {curated}.error_events
