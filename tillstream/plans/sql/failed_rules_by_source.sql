SELECT
    source_system,
    rule_name,
    count(*) AS error_count,
    count(*) FILTER (NOT flag) AS failed_count,
    count(*) FILTER (flag IS NULL) AS undecided_count,
    count(*) FILTER (flag IS NOT TRUE AND others_pass) AS sole_cause_count
FROM (
    SELECT source_system, 'quantity', is_valid_quantity, is_valid_amount AND is_amount_consistent
    FROM error_events
    UNION ALL
    SELECT source_system, 'amount', is_valid_amount, is_valid_quantity AND is_amount_consistent
    FROM error_events
    UNION ALL
    SELECT source_system, 'consistency', is_amount_consistent, is_valid_quantity AND is_valid_amount
    FROM error_events
) AS checks (source_system, rule_name, flag, others_pass)
GROUP BY ALL
