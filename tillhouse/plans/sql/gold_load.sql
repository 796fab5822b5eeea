SELECT table_name, row_count, transactions, total_revenue, max_return_rate_pct
FROM $mart_totals
