WITH delays AS (
    SELECT
        date_trunc('month', sale_date)::DATE AS month_start,
        _loaded_at::DATE - sale_date AS delay
    FROM $valid_sales AS kept
    JOIN sales_raw USING (_row_id)
)
SELECT
    month_start,
    count(*) AS transactions,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay IN (0, 1)) AS on_time,
    count(*) FILTER (delay BETWEEN 2 AND 7) AS late_week,
    count(*) FILTER (delay > 7) AS late_longer,
    count(*) - count(delay) AS unknown_delay,
    max(delay)::INT AS max_delay_days,
    list(delay::INT ORDER BY delay NULLS LAST)[(99 * count(delay) + 99) // 100] AS p99_delay_days
FROM delays
GROUP BY 1
