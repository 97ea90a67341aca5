FROM ${latest_metrics}
