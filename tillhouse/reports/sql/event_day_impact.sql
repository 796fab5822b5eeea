SELECT
    is_event_day,
    count(*) AS transactions,
    sum(s.total_revenue) AS total_revenue,
    round((1000 * sum(s.total_revenue))::BIGINT // count(s.total_revenue) * 0.001, 2)::DOUBLE
        AS avg_revenue_per_txn,
    round(100000 * sum(is_returned::INT)::BIGINT // count(is_returned) * 0.001, 2)::DOUBLE
        AS return_rate_pct
FROM $sales_enriched AS s
GROUP BY 1
