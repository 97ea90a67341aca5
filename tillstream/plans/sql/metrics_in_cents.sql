-- Building block: the current metrics with their sales in cents.
SELECT *, round(gross_sales * 100)::BIGINT AS cents FROM ${latest_metrics}
