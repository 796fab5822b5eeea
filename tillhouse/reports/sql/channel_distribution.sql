SELECT
    channel,
    count(*) AS transactions,
    round(100000 * count(*) // (sum(count(*)) OVER ())::BIGINT * 0.001, 2)::DOUBLE AS pct_of_total,
    sum(total_revenue) AS total_revenue,
    round((100 * sum(sku_price))::BIGINT // count(sku_price) * 0.01, 0)::DOUBLE AS avg_price_pkr
FROM $sales_enriched
GROUP BY 1
ORDER BY 2 DESC
