WITH sales AS (
    SELECT *, count(*) OVER (PARTITION BY city, payment_method) AS method_sales
    FROM $sales_enriched
)
SELECT
    city,
    count(*) AS transactions,
    sum(total_revenue) AS total_revenue,
    round((1000 * sum(sku_price))::BIGINT // count(sku_price) * 0.001, 2)::DOUBLE
        AS avg_basket_value_pkr,
    round(100000 * sum(is_returned::INT)::BIGINT // count(is_returned) * 0.001, 2)::DOUBLE
        AS return_rate_pct,
    first(payment_method ORDER BY method_sales DESC, payment_method) AS top_payment_method
FROM sales
GROUP BY 1
ORDER BY 3 DESC NULLS LAST
