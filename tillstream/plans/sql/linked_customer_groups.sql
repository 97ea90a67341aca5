WITH RECURSIVE named AS (FROM sale_events WHERE customer_id <> ''),
uses AS (
    FROM (
        SELECT customer_id, 'email' AS kind, lower(trim(customer_email, ' ')) AS contact FROM named
        UNION
        SELECT customer_id, 'address', ip_address FROM named
    )
    WHERE contact <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
),
links AS (SELECT a.customer_id, b.customer_id AS other FROM uses a JOIN uses b USING (kind, contact)),
reach AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM named
    UNION
    SELECT reach.customer_id, links.other FROM reach JOIN links ON reach.other = links.customer_id
)
SELECT
    customer_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    (sum(flagged) OVER (PARTITION BY group_id))::BIGINT AS group_flagged_events
FROM (SELECT customer_id, min(other) AS group_id FROM reach GROUP BY ALL)
JOIN (
    SELECT customer_id, count(*) FILTER (quantity >= 20 OR order_amount >= 5000) AS flagged FROM named GROUP BY ALL
) USING (customer_id)
