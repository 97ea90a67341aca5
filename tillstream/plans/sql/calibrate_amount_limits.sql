WITH RECURSIVE clipping AS (
    SELECT category, currency, count(*) AS order_count, list(cents) AS kept, 0 AS steps
    FROM ${facts_in_cents}
    GROUP BY category, currency
    UNION ALL
    SELECT category, currency, order_count, list_filter(kept, lambda cents: cents <= ceiling_cents), steps + 1
    FROM (SELECT *, round(list_avg(kept) + 3 * list_stddev_pop(kept)) AS ceiling_cents FROM clipping)
    WHERE list_max(kept) > ceiling_cents
)
SELECT
    category, currency, order_count,
    len(kept) AS kept_count,
    list_avg(kept) / 100 AS kept_mean,
    round(list_avg(kept) + 3 * list_stddev_pop(kept)) / 100 AS amount_limit,
    steps AS round_count
FROM clipping
QUALIFY steps = max(steps) OVER (PARTITION BY category, currency)
