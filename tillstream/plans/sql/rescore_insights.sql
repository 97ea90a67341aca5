WITH flagged AS (
    SELECT
        insight_id AS stored_id, risk_score AS old_risk_score, risk_level AS old_risk_level,
        model_provider AS old_provider, order_id, anomaly_reason, quantity, order_amount
    FROM anomaly_insights
)
SELECT
    stored_id AS insight_id, old_risk_score, old_risk_level, old_provider,
    risk_score, risk_level, 'rules_based_ai_baseline' AS model_provider
FROM ${risk_of_flagged}
WHERE risk_score <> old_risk_score OR risk_level <> old_risk_level
