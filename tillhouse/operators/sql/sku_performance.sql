SELECT
    sku, sku_name, product_family, price_tier, sku_price, sale_year, quarter_label,
    count(*) AS total_transactions,
    sum(s.total_revenue) AS total_revenue,
    sum(is_returned::INT)::BIGINT AS returns,
    round(100000 * returns // total_transactions * 0.001, 2)::DOUBLE AS return_rate_pct,
    sum(refund_amount) AS total_refund_cost,
    count(*) FILTER (channel = 'Online') AS online_units,
    count(*) FILTER (channel = 'In-Store') AS instore_units,
    count(*) FILTER (is_event_day) AS event_day_units,
    count(*) FILTER (NOT is_event_day) AS non_event_units,
    rank() OVER by_revenue AS revenue_rank_in_year
FROM $sales_enriched AS s
GROUP BY 1, 2, 3, 4, 5, 6, 7
WINDOW by_revenue AS (PARTITION BY sale_year ORDER BY sum(s.total_revenue) DESC NULLS LAST)
