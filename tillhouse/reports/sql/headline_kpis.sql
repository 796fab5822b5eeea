WITH sales AS $sales_enriched,
best_family AS (
    SELECT product_family AS name, sum(total_revenue) AS revenue FROM sales
    GROUP BY 1 HAVING name IS NOT NULL AND revenue IS NOT NULL ORDER BY 2 DESC, 1 LIMIT 1
),
best_city AS (
    SELECT city AS name, sum(total_revenue) AS revenue FROM sales
    GROUP BY 1 HAVING revenue IS NOT NULL ORDER BY 2 DESC, 1 LIMIT 1
)
SELECT
    count(*) AS transactions,
    sum(total_revenue) AS total_revenue,
    round(100000 * sum(is_returned::INT)::BIGINT // count(*) * 0.001, 2)::DOUBLE AS return_rate_pct,
    round(100000 * sum((payment_method = 'COD')::INT)::BIGINT // count(*) * 0.001, 2)::DOUBLE
        AS cod_pct,
    (SELECT name FROM best_family) AS top_family,
    (SELECT revenue FROM best_family) AS top_family_revenue,
    (SELECT name FROM best_city) AS top_city,
    (SELECT revenue FROM best_city) AS top_city_revenue,
    (SELECT payment_method FROM sales GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
        AS top_payment_method
FROM sales
