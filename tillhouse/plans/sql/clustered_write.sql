SELECT
    month_start, channel,
    count(*) AS transactions,
    sum(total_revenue) AS total_revenue,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date,
    count(DISTINCT sku) AS skus,
    count(DISTINCT city) AS cities
FROM $sales_enriched
GROUP BY 1, 2
