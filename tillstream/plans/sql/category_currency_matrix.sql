SELECT category, currency, order_count, gross_sales, avg_order_value
FROM ${kpi_slicer_totals}
WHERE all_channels AND NOT all_categories AND NOT all_currencies
