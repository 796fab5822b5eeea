SELECT
    'daily_sales' AS mart,
    (row_number() OVER (ORDER BY sale_date, channel))::INT AS position,
    sale_date::VARCHAR AS period,
    channel AS subject,
    total_revenue,
    NULL::BIGINT AS revenue_rank
FROM $daily_sales
QUALIFY position <= 10
UNION ALL
SELECT
    'sku_performance',
    (row_number() OVER (ORDER BY sale_year, revenue_rank_in_year, sku, quarter_label))::INT AS n,
    quarter_label, sku, total_revenue, revenue_rank_in_year
FROM $sku_performance
QUALIFY n <= 10
UNION ALL
SELECT
    'city_performance',
    (row_number() OVER (ORDER BY sale_year, revenue_rank, city, quarter_label))::INT AS n,
    quarter_label, city, total_revenue, revenue_rank
FROM $city_performance
QUALIFY n <= 10
