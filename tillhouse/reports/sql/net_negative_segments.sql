SELECT
    product_family,
    city,
    count(*) AS total_units,
    sum(is_returned::INT)::BIGINT AS returned_units,
    round(100000 * returned_units // total_units * 0.001, 2)::DOUBLE AS return_rate_pct,
    sum(s.refund_amount) AS total_refund_value,
    sum(s.gross_revenue) AS gross_revenue
FROM $sales_enriched AS s
GROUP BY 1, 2
HAVING sum(s.refund_amount) >= sum(s.gross_revenue)
ORDER BY return_rate_pct DESC NULLS LAST
