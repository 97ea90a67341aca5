-- Building block: the valid, timed messages with their delivery and whether the watermark lets them count.
WITH delivered AS (
    SELECT
        *,
        date_trunc('minute', event_timestamp) AS window_start,
        round(order_amount * 100)::BIGINT AS cents,
        CASE
            WHEN kafka_timestamp < TIMESTAMPTZ '2025-03-30 21:00:30+00' THEN 1
            WHEN kafka_timestamp < TIMESTAMPTZ '2025-03-30 23:30:30+00' THEN 2
            ELSE 3
        END AS delivery
    FROM ${judged_messages}
    WHERE quality_status = 'valid' AND event_timestamp IS NOT NULL
)
SELECT
    *,
    coalesce(
        window_start + INTERVAL 11 MINUTES
            > (SELECT max(event_timestamp) FROM delivered earlier WHERE earlier.delivery < this.delivery),
        true
    ) AS is_kept
FROM delivered this
