WITH spaced AS (
    SELECT
        *,
        epoch_us(event_timestamp)
            - epoch_us(lag(event_timestamp) OVER (PARTITION BY customer_id ORDER BY event_timestamp)) AS pause
    FROM ${facts_in_cents}
    WHERE event_timestamp IS NOT NULL AND customer_id <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600e6) OVER (PARTITION BY customer_id ORDER BY event_timestamp) AS burst
    FROM spaced
)
SELECT
    customer_id,
    min(event_timestamp) AS first_time,
    max(event_timestamp) AS last_time,
    count(*) AS order_count,
    sum(cents) / 100 AS gross_sales
FROM numbered
GROUP BY customer_id, burst
HAVING count(*) >= 3
