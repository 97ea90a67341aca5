-- What the fact and error tables hold per day, whatever files it lies in.
WITH filed AS (
    SELECT 'fact_events' AS table_name, event_timestamp AS filed_by, batch_id, cents FROM ${facts_in_cents}
    UNION ALL
    SELECT 'error_events', ingestion_timestamp, batch_id, NULL FROM error_events
)
SELECT
    table_name,
    timezone('UTC', filed_by)::DATE AS table_date,
    coalesce(table_date < DATE '2025-03-29', false) AS is_closed,
    count(*) AS row_count,
    count(DISTINCT batch_id) AS batch_count,
    sum(cents) / 100 AS gross_sales
FROM filed
GROUP BY table_name, table_date
