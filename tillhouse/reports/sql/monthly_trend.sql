SELECT
    month_start,
    sale_year,
    strftime(month_start, '%b %Y') AS month_label,
    count(*) AS transactions,
    sum(total_revenue) AS total_revenue,
    sum(is_returned::INT)::BIGINT AS returns,
    round(100000 * returns // count(is_returned) * 0.001, 2)::DOUBLE AS return_rate_pct
FROM $sales_enriched
GROUP BY 1, 2
ORDER BY 1
