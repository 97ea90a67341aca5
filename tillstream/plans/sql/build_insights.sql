WITH flagged AS ${anomaly_events}, scored AS ${risk_of_flagged}
SELECT
    insight_id,
    TIMESTAMPTZ '2025-03-31 00:00:00+00' AS generated_at,
    * EXCLUDE (insight_id),
    'rules_based_ai_baseline' AS model_provider
FROM ${prose_of_scored}
