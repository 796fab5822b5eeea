SELECT
    month_start, sale_year, total_revenue,
    sum(total_revenue) OVER (PARTITION BY sale_year ORDER BY month_start) AS ytd_revenue,
    sum(total_revenue) OVER (ORDER BY month_start) AS running_revenue
FROM $monthly_trend
