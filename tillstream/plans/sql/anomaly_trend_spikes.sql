WITH hours AS (
    SELECT anomaly_reason, time_bucket(INTERVAL 1 HOUR, event_timestamp) AS hour_start, count(*) AS anomaly_count
    FROM ${anomaly_events}
    WHERE event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, earlier / 24 AS baseline, anomaly_count >= 3 AND anomaly_count * 8 > earlier AS is_spike
FROM hours this,
LATERAL (
    SELECT coalesce(sum(anomaly_count), 0) AS earlier
    FROM hours
    WHERE anomaly_reason IS NOT DISTINCT FROM this.anomaly_reason
        AND hour_start < this.hour_start AND hour_start >= this.hour_start - INTERVAL 24 HOURS
)
