WITH quarters AS (
    SELECT
        city, sale_year, quarter_label,
        count(*) AS n,
        sum(total_revenue) AS revenue,
        (100 * sum(sku_price))::BIGINT AS price_cents,
        count(sku_price) AS priced,
        sum(is_returned::INT)::BIGINT AS returned,
        count(*) FILTER (channel = 'Online') AS online,
        count(*) FILTER (payment_method = 'Cash') AS cash,
        count(*) FILTER (payment_method = 'COD') AS cod,
        count(*) FILTER (payment_method = 'Bank Transfer') AS transfers
    FROM $sales_enriched
    GROUP BY ALL
)
SELECT
    city, sale_year, quarter_label,
    n AS transactions,
    revenue AS total_revenue,
    round(price_cents // priced * 0.01, 0)::DOUBLE AS avg_basket_pkr,
    round(100000 * returned // n * 0.001, 2)::DOUBLE AS return_rate_pct,
    round(100000 * online // n * 0.001, 2)::DOUBLE AS online_pct,
    round(100000 * cash // n * 0.001, 2)::DOUBLE AS cash_pct,
    round(100000 * cod // n * 0.001, 2)::DOUBLE AS cod_pct,
    round(100000 * transfers // n * 0.001, 2)::DOUBLE AS bank_transfer_pct,
    sku_name AS most_popular_sku,
    rank() OVER (PARTITION BY sale_year ORDER BY revenue DESC NULLS LAST) AS revenue_rank
FROM quarters
JOIN $city_best_sellers AS best USING (city, sale_year)
