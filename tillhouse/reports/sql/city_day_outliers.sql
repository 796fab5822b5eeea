WITH sales AS $sales_cleaned,
city_days AS (SELECT city, sale_date, count(*) AS n FROM sales GROUP BY ALL),
city_months AS (SELECT city, month_start, count(*) AS city_month FROM sales GROUP BY ALL),
days AS (SELECT month_start, sale_date, count(*) AS nation_day FROM sales GROUP BY ALL),
months AS (SELECT month_start, count(*)::HUGEINT AS nation_month FROM sales GROUP BY ALL),
judged AS (
    SELECT *, coalesce(n, 0) * nation_month - nation_day * city_month AS excess
    FROM city_months
    JOIN months USING (month_start)
    JOIN days USING (month_start)
    LEFT JOIN city_days USING (city, sale_date)
)
SELECT
    city, sale_date,
    coalesce(n, 0) AS transactions,
    nation_day * city_month / nation_month AS expected,
    (transactions - expected) / sqrt(expected) AS score,
    if(score > 0, 'high', 'low') AS direction
FROM judged
WHERE abs(excess) >= 3 * nation_month
    AND excess * excess >= 16 * nation_month * nation_day * city_month
