FROM (
    SELECT
        time_bucket(INTERVAL 5 MINUTES, kafka_timestamp) AS window_start,
        count(*) AS message_count,
        count(*) FILTER (quality_status = 'invalid') AS invalid_count,
        count(*) FILTER (is_anomaly) AS anomaly_count,
        message_count >= 5 AND invalid_count * 5 > message_count AS rate_alert,
        anomaly_count > 10 AS count_alert
    FROM ${judged_messages}
    GROUP BY 1
)
WHERE rate_alert OR count_alert
