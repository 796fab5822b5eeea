WITH sales AS $sales_enriched,
scoped AS (
    SELECT 'national' AS scope, NULL::VARCHAR AS scope_value, payment_method FROM sales
    UNION ALL SELECT 'city', city, payment_method FROM sales
    UNION ALL SELECT 'channel', channel, payment_method FROM sales
)
SELECT
    scope, scope_value, payment_method,
    count(*) AS transactions,
    round(100000 * count(*) // (sum(count(*)) OVER here)::BIGINT * 0.001, 2)::DOUBLE AS share_pct,
    rank() OVER (here ORDER BY count(*) DESC) AS payment_rank
FROM scoped
GROUP BY 1, 2, 3
WINDOW here AS (PARTITION BY scope, scope_value)
