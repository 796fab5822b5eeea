WITH weeks AS (
    SELECT
        week_start, channel,
        count(*) AS transactions,
        sum(s.total_revenue) AS total_revenue,
        sum(s.total_revenue) FILTER (day_type = 'Weekday') AS weekday_revenue,
        sum(s.total_revenue) FILTER (day_type = 'Weekend') AS weekend_revenue,
        (100 * sum(s.total_revenue))::BIGINT AS cents
    FROM $sales_enriched AS s
    GROUP BY 1, 2
)
SELECT
    this.* EXCLUDE (cents),
    round(100000 * (this.cents - earlier.cents) // nullif(earlier.cents, 0) * 0.001, 2)::DOUBLE
        AS growth_pct
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.channel = this.channel AND earlier.week_start = this.week_start - 7
