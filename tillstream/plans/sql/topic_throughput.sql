SELECT
    topic,
    minute_start,
    count(*) AS message_count,
    count(*) / 60 AS messages_per_second,
    sum(coalesce(octet_length(message_key), 0) + coalesce(octet_length(message_value), 0))::BIGINT AS byte_count,
    max(in_second) AS peak_per_second,
    first(kafka_partition ORDER BY in_partition DESC, kafka_partition) AS busiest_partition,
    max(in_partition) / count(*) AS busiest_share
FROM (
    SELECT
        *,
        date_trunc('minute', kafka_timestamp) AS minute_start,
        count(*) OVER (PARTITION BY topic, date_trunc('second', kafka_timestamp)) AS in_second,
        count(*) OVER (PARTITION BY topic, minute_start, kafka_partition) AS in_partition
    FROM sale_messages
)
GROUP BY ALL
