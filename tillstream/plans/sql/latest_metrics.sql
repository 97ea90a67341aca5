FROM metric_updates
QUALIFY row_number() OVER (PARTITION BY window_start, sales_channel, category, currency ORDER BY batch_id DESC) = 1
