-- Insights without their id and folder columns.
SELECT * EXCEPT (insight_id, generated_date, load_id) FROM {curated}.anomaly_insights
