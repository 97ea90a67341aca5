WITH known AS (SELECT list(column_name) AS fields FROM (DESCRIBE sale_events)),
payloads AS (
    SELECT
        kafka_timestamp,
        CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body,
        (FROM known) AS fields
    FROM (SELECT *, try(decode(message_value)) AS text FROM sale_messages)
),
sightings AS (
    SELECT *, unnest(if(body IS NULL, [NULL], list_distinct(json_keys(body) || fields))) AS field_name
    FROM payloads
)
SELECT
    field_name,
    CASE coalesce(json_type(body, '/' || field_name), if(body IS NULL, 'UNREADABLE', 'ABSENT'))
        WHEN 'UNREADABLE' THEN 'unreadable'
        WHEN 'ABSENT' THEN 'absent'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS json_kind,
    coalesce(list_contains(fields, field_name), false) AS is_known,
    count(*) AS message_count,
    min(kafka_timestamp) AS first_seen,
    max(kafka_timestamp) AS last_seen
FROM sightings
GROUP BY ALL
