SELECT window_start, category, sum(cents) / 100 AS gross_sales FROM ${metrics_in_cents} GROUP BY ALL
