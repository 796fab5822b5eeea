SELECT product_family, month_start, count(*) AS transactions
FROM $sales_enriched
GROUP BY 1, 2
