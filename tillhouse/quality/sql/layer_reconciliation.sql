WITH figures (table_name, source_table, transactions, total_revenue) AS (
    SELECT 'sales_raw', NULL, count(*), NULL FROM sales_raw
    UNION ALL
    SELECT 'sales_cleaned', 'sales_raw', count(*), NULL FROM $sales_cleaned
    UNION ALL
    SELECT 'sales_enriched', 'sales_cleaned', count(*), sum(total_revenue) FROM $sales_enriched
    UNION ALL
    SELECT table_name, 'sales_enriched', coalesce(transactions, 0), total_revenue FROM $mart_totals
)
SELECT
    this.*,
    this.transactions - origin.transactions AS transactions_diff,
    this.total_revenue - origin.total_revenue AS revenue_diff
FROM figures AS this
LEFT JOIN figures AS origin ON origin.table_name = this.source_table
