WITH timed AS (
    SELECT
        cents,
        date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS minute_end,
        max(event_timestamp) OVER (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
    FROM ${facts_in_cents}
    WHERE event_timestamp IS NOT NULL
)
SELECT
    delay_minutes,
    count(cents) AS dropped_orders,
    coalesce(sum(cents), 0) / 100 AS dropped_sales,
    count(cents) / nullif((SELECT count(*) FROM timed), 0) AS dropped_share
FROM unnest([1, 5, 10, 30, 60, 1440]) AS delays (delay_minutes)
LEFT JOIN timed ON minute_end <= horizon - to_minutes(delay_minutes)
GROUP BY delay_minutes
