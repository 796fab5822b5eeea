SELECT city, sale_year, sku_name, count(*) AS transactions
FROM $sales_enriched
GROUP BY 1, 2, 3
QUALIFY transactions = max(transactions) OVER (PARTITION BY city, sale_year)
