-- The daily mart per channel and month, and per channel and year (sale_month null).
SELECT
    sale_year,
    sale_month,
    channel,
    sum(total_transactions)::BIGINT AS total_transactions,
    sum(total_units)::BIGINT AS total_units,
    sum(total_revenue) AS total_revenue,
    sum(gross_revenue) AS gross_revenue,
    sum(total_delivery_income)::BIGINT AS total_delivery_income,
    sum(total_returns)::BIGINT AS total_returns,
    sum(total_refunds) AS total_refunds,
    avg(return_rate_pct) AS avg_return_rate_pct,
    sum(event_day_txns)::BIGINT AS event_day_txns,
    avg(avg_order_value) AS avg_order_value
FROM $daily_sales
GROUP BY sale_year, channel, ROLLUP (sale_month)
