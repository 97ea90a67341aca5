SELECT member AS category, gross_sales FROM ${last_hour_leaders} WHERE dimension = 'category' AND sales_rank = 1
