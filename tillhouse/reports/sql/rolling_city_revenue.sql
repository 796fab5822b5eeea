WITH sold AS (
    SELECT city, sale_date, count(*) AS n, sum(total_revenue) AS earned
    FROM $sales_enriched
    GROUP BY 1, 2
),
days AS (
    SELECT
        city,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sold
    GROUP BY 1
),
series AS (
    SELECT
        city, sale_date,
        coalesce(n, 0) AS transactions,
        coalesce(earned, 0) AS revenue,
        coalesce(sum(earned) OVER (by_day ROWS 6 PRECEDING), 0) AS revenue_7d,
        coalesce(sum(earned) OVER (by_day ROWS 27 PRECEDING), 0) AS revenue_28d
    FROM days
    LEFT JOIN sold USING (city, sale_date)
    WINDOW by_day AS (PARTITION BY city ORDER BY sale_date)
)
SELECT this.*, earlier.revenue_28d AS revenue_28d_year_ago
FROM series AS this
LEFT JOIN series AS earlier ON earlier.city = this.city AND earlier.sale_date = this.sale_date - 364
