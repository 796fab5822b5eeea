SELECT
    is_event_day, product_family, channel, city,
    count(*) AS transactions,
    sum(s.total_revenue) AS total_revenue,
    sum(is_returned::INT)::BIGINT AS returned,
    round(100000 * returned // transactions * 0.001, 2)::DOUBLE AS return_rate_pct,
    round((1000 * sum(s.total_revenue))::BIGINT // count(s.total_revenue) * 0.001, 2)::DOUBLE
        AS avg_order_value,
    round(1000 * transactions // count(DISTINCT sale_date) * 0.001, 2)::DOUBLE AS avg_daily_txns
FROM $sales_enriched AS s
GROUP BY 1, 2, 3, 4
