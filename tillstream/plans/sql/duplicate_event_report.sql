SELECT
    event_id,
    count(*) AS copy_count,
    count(DISTINCT sent) AS version_count,
    count(DISTINCT order_id) AS order_count,
    version_count > 1 AS is_conflict
FROM sale_events sent
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
