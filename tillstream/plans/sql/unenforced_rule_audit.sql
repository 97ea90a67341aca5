SELECT
    rule_name,
    count(cents) AS row_count,
    coalesce(sum(cents), 0) / 100 AS gross_sales,
    count(cents) / nullif((SELECT count(*) FROM fact_events), 0) AS row_share
FROM unnest(['missing_required_field', 'unaccepted_currency', 'test_event', 'late_event', 'unreadable_time'])
    AS rules (rule_name)
LEFT JOIN ${facts_in_cents} ON CASE rule_name
    WHEN 'missing_required_field' THEN event_id || event_time || order_id || customer_id || product_id IS NULL
    WHEN 'unaccepted_currency' THEN currency IS NULL OR currency NOT IN ('USD', 'GBP', 'EUR')
    WHEN 'test_event' THEN is_test_event
    WHEN 'late_event' THEN kafka_timestamp > event_timestamp + INTERVAL 10 MINUTES
    WHEN 'unreadable_time' THEN event_timestamp IS NULL
END
GROUP BY rule_name
