WITH days AS (
    SELECT
        sale_date,
        count(*) FILTER (is_event_day) > count(*) FILTER (NOT is_event_day) AS is_event,
        count(*) AS n,
        coalesce(sum(total_revenue), 0) AS revenue
    FROM $sales_enriched
    GROUP BY 1
),
runs AS (
    SELECT
        min(sale_date) AS start_date,
        max(sale_date) AS end_date,
        sum(n)::BIGINT AS transactions,
        avg(revenue)::DOUBLE AS event_daily_revenue
    FROM (SELECT *, row_number() OVER (ORDER BY sale_date) AS place FROM days WHERE is_event)
    GROUP BY sale_date - place::INT
),
compared AS (
    SELECT
        *,
        (
            SELECT avg(revenue)::DOUBLE FROM days
            WHERE NOT is_event AND sale_date BETWEEN start_date - 14 AND start_date - 1
        ) AS before_daily_revenue,
        (
            SELECT avg(revenue)::DOUBLE FROM days
            WHERE NOT is_event AND sale_date BETWEEN end_date + 1 AND end_date + 7
        ) AS after_daily_revenue
    FROM runs
)
SELECT
    *,
    event_daily_revenue / nullif(before_daily_revenue, 0) AS lift_ratio,
    after_daily_revenue / nullif(before_daily_revenue, 0) AS after_ratio
FROM compared
