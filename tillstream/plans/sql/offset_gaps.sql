SELECT
    topic, kafka_partition,
    previous + 1 AS first_missing, kafka_offset - 1 AS last_missing, kafka_offset - previous - 1 AS missing_count
FROM (
    SELECT *, lag(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS previous
    FROM (FROM fact_events UNION ALL FROM error_events)
)
WHERE kafka_offset > previous + 1
