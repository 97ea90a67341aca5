FROM (
    SELECT
        time_bucket(INTERVAL 1 HOUR, event_timestamp) AS hour_start,
        count(*) AS event_count,
        count(*) FILTER (quality_status = 'invalid') AS invalid_count,
        count(*) FILTER (is_anomaly) AS anomaly_count,
        invalid_count / event_count AS invalid_rate,
        invalid_count * 5 > event_count AS rate_alert,
        anomaly_count > 40 AS count_alert
    FROM ${judged_events}
    GROUP BY 1
)
WHERE rate_alert OR count_alert
