WITH risks AS (
    SELECT
        customer_id,
        row_number() OVER (ORDER BY sum(risk_score) DESC, customer_id)::INTEGER AS risk_rank,
        count(*) AS insight_count,
        count(*) FILTER (risk_level = 'HIGH') AS high_count,
        sum(risk_score)::BIGINT AS total_risk
    FROM anomaly_insights
    WHERE customer_id <> ''
    GROUP BY customer_id
)
SELECT risks.*, count(cents) AS accepted_orders, coalesce(sum(cents), 0) / 100 AS accepted_sales
FROM risks LEFT JOIN ${facts_in_cents} USING (customer_id)
WHERE risk_rank <= 100
GROUP BY ALL
