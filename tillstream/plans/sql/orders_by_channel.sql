SELECT sales_channel, sum(order_count)::BIGINT AS order_count FROM ${latest_metrics} GROUP BY ALL
