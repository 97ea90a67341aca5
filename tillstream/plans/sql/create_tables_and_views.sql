FROM (
    VALUES
        ('fact_events', 'table', 31, (SELECT count(*) FROM fact_events)),
        ('error_events', 'table', 31, (SELECT count(*) FROM error_events)),
        ('metric_updates', 'table', 11, (SELECT count(*) FROM metric_updates)),
        ('anomaly_insights', 'table', 17, (SELECT count(*) FROM anomaly_insights)),
        ('realtime_kpis', 'view', 6, 1),
        ('business_summary', 'view', 8, 1),
        ('sales_trends', 'view', 9, (SELECT count(*) FROM ${sales_trends})),
        ('anomaly_events', 'view', 10, (SELECT count(*) FROM ${anomaly_events})),
        ('insight_feed', 'view', 16, (SELECT count(*) FROM anomaly_insights))
) AS objects (object_name, kind, column_count, row_count)
