SELECT
    'sales_enriched' AS table_name,
    count(*) AS row_count,
    count(DISTINCT sku) AS distinct_skus,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date,
    sum(total_revenue) AS total_revenue
FROM $sales_enriched
UNION ALL
SELECT 'sales_cleaned', count(*), count(DISTINCT sku), min(sale_date), max(sale_date), NULL
FROM $sales_cleaned
UNION ALL
SELECT 'anomalies', count(*), count(DISTINCT sku), min(sale_date), max(sale_date), NULL
FROM $anomalies
UNION ALL
SELECT 'sku_details_cleaned', count(*), count(DISTINCT sku), NULL, NULL, NULL
FROM $sku_details_cleaned
