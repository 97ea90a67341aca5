SELECT 'fact_events' AS table_name, count(*) AS row_count, max(ingestion_timestamp) AS latest_time FROM fact_events
UNION ALL SELECT 'error_events', count(*), max(ingestion_timestamp) FROM error_events
UNION ALL SELECT 'metric_updates', count(*), max(window_end) FROM metric_updates
UNION ALL SELECT 'anomaly_insights', count(*), max(generated_at) FROM anomaly_insights
