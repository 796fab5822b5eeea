WITH sales AS $sales_enriched,
cities AS (
    SELECT
        city,
        count(*) AS city_sales,
        sum(total_revenue) AS city_revenue,
        rank() OVER (ORDER BY sum(total_revenue) DESC NULLS LAST) AS city_revenue_rank
    FROM sales
    GROUP BY 1
)
SELECT
    city, channel,
    count(*) AS transactions,
    sum(total_revenue) AS total_revenue,
    round(100000 * count(*) // city_sales * 0.001, 2)::DOUBLE AS share_in_city_pct,
    city_revenue, city_revenue_rank
FROM sales
JOIN cities USING (city)
GROUP BY city, channel, city_sales, city_revenue, city_revenue_rank
