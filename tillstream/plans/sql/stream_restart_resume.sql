SELECT
    stored_in, topic, kafka_partition,
    count(*) AS row_count,
    count(DISTINCT kafka_offset) AS distinct_offsets,
    min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset
FROM ${judged_messages}
GROUP BY ALL
