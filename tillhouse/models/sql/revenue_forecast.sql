WITH sales AS $sales_enriched,
monthly AS (
    SELECT scope, scope_value, month_start, sum(total_revenue)::DOUBLE AS revenue
    FROM (
        SELECT 'total' AS scope, '' AS scope_value, * FROM sales
        UNION ALL SELECT 'channel', channel, * FROM sales
        UNION ALL SELECT 'family', product_family, * FROM sales WHERE product_family IS NOT NULL
    )
    GROUP BY ALL
),
months AS (
    SELECT
        scope, scope_value,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start,
        (SELECT max(month_start) FROM sales) AS last_month
    FROM monthly
    GROUP BY 1, 2
),
lines AS (
    SELECT
        scope, scope_value, last_month,
        count(*)::INT AS history_months,
        regr_slope(coalesce(revenue, 0), date_diff('month', last_month, month_start)) AS slope,
        regr_intercept(coalesce(revenue, 0), date_diff('month', last_month, month_start)) AS level
    FROM months
    LEFT JOIN monthly USING (scope, scope_value, month_start)
    GROUP BY 1, 2, 3
)
SELECT
    scope,
    nullif(scope_value, '') AS scope_value,
    (last_month + to_months(ahead::INT))::DATE AS forecast_month,
    history_months,
    if(history_months > 1, level + slope * ahead, NULL) AS forecast_revenue
FROM (SELECT *, unnest(range(1, 13)) AS ahead FROM lines)
