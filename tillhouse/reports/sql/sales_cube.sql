SELECT
    grouping(sale_year, product_family, city, channel)::INT AS rolled_up,
    sale_year, product_family, city, channel,
    count(*) AS transactions,
    count(*) FILTER (is_returned) AS returns,
    sum(total_revenue) AS total_revenue,
    sum(refund_amount) AS total_refunds,
    count(DISTINCT sale_date) AS selling_days
FROM $sales_enriched
GROUP BY CUBE (sale_year, product_family, city, channel)
HAVING count(*) > 0
