SELECT
    table_name, topic, kafka_partition, kafka_offset,
    count(*) - 1 AS removed_count, min(batch_id) AS kept_batch_id, max(batch_id) AS last_batch_id
FROM (
    SELECT 'fact_events' AS table_name, * FROM fact_events
    UNION ALL
    SELECT 'error_events', * FROM error_events
)
GROUP BY ALL
HAVING count(*) > 1
