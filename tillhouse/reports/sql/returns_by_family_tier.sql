SELECT
    product_family,
    price_tier,
    count(*) AS total_units,
    sum(is_returned::INT)::BIGINT AS returned_units,
    round(100000 * returned_units // total_units * 0.001, 2)::DOUBLE AS return_rate_pct,
    sum(refund_amount) AS total_refund_value
FROM $sales_enriched
GROUP BY 1, 2
ORDER BY return_rate_pct DESC NULLS LAST
