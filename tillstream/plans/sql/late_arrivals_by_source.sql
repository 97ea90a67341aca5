SELECT
    source_system,
    count(*) AS event_count,
    count(*) - count(event_timestamp) AS timeless_count,
    count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay > 600000000) AS late_count,
    coalesce(sum(cents) FILTER (delay > 600000000), 0) / 100 AS late_sales,
    max(delay) / 1000000 AS max_delay_seconds
FROM (SELECT *, epoch_us(kafka_timestamp) - epoch_us(event_timestamp) AS delay FROM ${facts_in_cents})
GROUP BY ALL
