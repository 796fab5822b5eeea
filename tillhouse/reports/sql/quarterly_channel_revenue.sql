SELECT
    sale_year, sale_quarter, quarter_label, channel,
    count(*) AS transactions,
    sum(s.total_revenue) AS total_revenue,
    round(
        (10000000 * sum(s.total_revenue))::BIGINT
        // nullif(100 * sum(sum(s.total_revenue)) OVER (PARTITION BY quarter_label), 0)::BIGINT
        * 0.001,
        2
    )::DOUBLE AS revenue_share_pct
FROM $sales_enriched AS s
GROUP BY 1, 2, 3, 4
