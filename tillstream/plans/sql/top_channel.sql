SELECT member AS sales_channel, gross_sales
FROM ${last_hour_leaders}
WHERE dimension = 'sales_channel' AND sales_rank = 1
