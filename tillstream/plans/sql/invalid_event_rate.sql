SELECT *, invalid_count / nullif(valid_count + invalid_count, 0) AS invalid_rate
FROM (
    SELECT
        (SELECT count(*) FROM fact_events) AS valid_count,
        (SELECT count(*) FROM error_events) AS invalid_count
)
