WITH years AS (
    SELECT
        sale_year,
        count(*) AS n,
        sum(total_revenue) AS revenue,
        (100 * sum(total_revenue))::BIGINT AS cents,
        sum(is_returned::INT)::BIGINT AS returned
    FROM $sales_enriched
    GROUP BY 1
)
SELECT
    this.sale_year,
    this.n AS transactions,
    this.revenue AS total_revenue,
    earlier.revenue AS previous_revenue,
    round(100000 * (this.cents - earlier.cents) // nullif(earlier.cents, 0) * 0.001, 2)::DOUBLE
        AS growth_pct,
    round(100000 * this.returned // this.n * 0.001, 2)::DOUBLE AS return_rate_pct
FROM years AS this
LEFT JOIN years AS earlier ON earlier.sale_year = this.sale_year - 1
