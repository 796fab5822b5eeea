WITH codes AS (
    SELECT sku, sku_price, true AS listed FROM $sku_details_cleaned WHERE sku IS NOT NULL
    UNION ALL
    SELECT sku, NULL, false FROM $valid_sales
)
SELECT
    sku,
    count(*) FILTER (listed) AS catalog_rows,
    count(DISTINCT sku_price) AS distinct_prices,
    count(*) FILTER (NOT listed) AS sales_rows,
    if(catalog_rows > 1, sales_rows * (catalog_rows - 1), 0) AS extra_rows,
    CASE
        WHEN catalog_rows = 0 THEN 'not_in_catalog'
        WHEN catalog_rows > 1 THEN 'repeated'
        WHEN distinct_prices = 0 THEN 'unpriced'
        WHEN sales_rows = 0 THEN 'never_sold'
        ELSE 'ok'
    END AS status
FROM codes
GROUP BY 1
