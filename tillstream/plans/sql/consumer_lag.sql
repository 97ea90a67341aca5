WITH messages AS (
    SELECT
        topic, kafka_partition, kafka_offset,
        date_trunc('minute', min(kafka_timestamp)) AS arrival,
        date_trunc('minute', greatest(min(kafka_timestamp), min(ingestion_timestamp))) AS load
    FROM (FROM fact_events UNION ALL FROM error_events)
    GROUP BY ALL
),
minutes AS (SELECT DISTINCT topic, kafka_partition, unnest([arrival, load]) AS minute_start FROM messages)
SELECT
    topic, kafka_partition, minute_start,
    count(*) FILTER (arrival = minute_start) AS arrived_count,
    count(*) FILTER (load = minute_start) AS loaded_count,
    count(*) FILTER (load > minute_start) AS waiting_count
FROM minutes JOIN messages USING (topic, kafka_partition)
WHERE minute_start BETWEEN arrival AND load
GROUP BY ALL
