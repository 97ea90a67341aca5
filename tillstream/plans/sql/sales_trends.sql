SELECT * EXCLUDE (window_end, batch_id) FROM ${latest_metrics}
