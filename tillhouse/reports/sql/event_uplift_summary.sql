SELECT
    is_event_day,
    round(sum(round(1000 * avg_daily_txns))::BIGINT // count(avg_daily_txns) * 0.001, 2)::DOUBLE
        AS avg_txns_per_day,
    round(sum(round(1000 * return_rate_pct))::BIGINT // count(return_rate_pct) * 0.001, 2)::DOUBLE
        AS avg_return_rate_pct,
    sum(transactions)::BIGINT AS total_transactions,
    sum(total_revenue) AS total_revenue
FROM $event_return_analysis
GROUP BY 1
