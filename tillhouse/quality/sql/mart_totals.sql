-- One row per mart, with its size and the totals of its columns.
SELECT
    'daily_sales' AS table_name,
    count(*) AS row_count,
    sum(total_transactions)::BIGINT AS transactions,
    sum(total_revenue) AS total_revenue,
    max(return_rate_pct) AS max_return_rate_pct
FROM $daily_sales
UNION ALL
SELECT
    'sku_performance',
    count(*), sum(total_transactions)::BIGINT, sum(total_revenue), max(return_rate_pct)
FROM $sku_performance
UNION ALL
SELECT
    'city_performance',
    count(*), sum(transactions)::BIGINT, sum(total_revenue), max(return_rate_pct)
FROM $city_performance
UNION ALL
SELECT
    'event_return_analysis',
    count(*), sum(transactions)::BIGINT, sum(total_revenue), max(return_rate_pct)
FROM $event_return_analysis
