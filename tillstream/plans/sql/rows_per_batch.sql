SELECT
    table_name,
    batch_id,
    count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY table_name ORDER BY batch_id))::BIGINT AS rows_so_far
FROM (
    SELECT 'fact_events' AS table_name, batch_id FROM fact_events
    UNION ALL SELECT 'error_events', batch_id FROM error_events
    UNION ALL SELECT 'metric_updates', batch_id FROM metric_updates
)
GROUP BY table_name, batch_id
