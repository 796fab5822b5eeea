-- Here and in the other statements, a quotient is cut off at one extra place by integer division
-- and then rounded as a decimal, which rounds its exact value.
SELECT
    sale_date, sale_year, sale_month, quarter_label, week_start, day_type, channel,
    count(*) AS total_transactions,
    sum(units_sold)::BIGINT AS total_units,
    sum(s.total_revenue) AS total_revenue,
    sum(s.gross_revenue) AS gross_revenue,
    sum(delivery_charges)::BIGINT AS total_delivery_income,
    sum(is_returned::INT)::BIGINT AS total_returns,
    sum(refund_amount) AS total_refunds,
    round(100000 * total_returns // total_transactions * 0.001, 2)::DOUBLE AS return_rate_pct,
    count(*) FILTER (is_event_day) AS event_day_txns,
    round((1000 * sum(s.total_revenue))::BIGINT // count(s.total_revenue) * 0.001, 2)::DOUBLE
        AS avg_order_value
FROM $sales_enriched AS s
GROUP BY 1, 2, 3, 4, 5, 6, 7
