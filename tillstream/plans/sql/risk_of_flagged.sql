-- Building block: the rows of a relation `flagged`, with their insight id, risk score and risk level.
SELECT
    *,
    left(sha256(coalesce(order_id, 'None') || '|' || coalesce(anomaly_reason, 'None')), 32) AS insight_id,
    least(
        100,
        35
        + if(contains(lower(anomaly_reason), 'non_positive_quantity'), 35, 0)
        + if(contains(lower(anomaly_reason), 'high_quantity') OR quantity >= 20, 25, 0)
        + if(contains(lower(anomaly_reason), 'high_value') OR order_amount >= 5000, 30, 0)
        + if(regexp_matches(lower(anomaly_reason), 'mismatch|quality'), 20, 0)
    ) AS risk_score,
    CASE WHEN risk_score >= 80 THEN 'HIGH' WHEN risk_score >= 55 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM flagged
