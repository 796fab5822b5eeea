WITH products AS (
    SELECT
        sale_year, sku,
        count(*) AS transactions,
        sum(s.total_revenue) AS total_revenue,
        rank() OVER best_first AS revenue_rank,
        (100 * sum(sum(s.total_revenue)) OVER best_first)::BIGINT AS cents_so_far,
        (100 * sum(sum(s.total_revenue)) OVER (PARTITION BY sale_year))::BIGINT AS year_cents
    FROM $sales_enriched AS s
    GROUP BY 1, 2
    WINDOW best_first AS (PARTITION BY sale_year ORDER BY sum(s.total_revenue) DESC NULLS LAST)
)
SELECT
    this.* EXCLUDE (cents_so_far, year_cents),
    earlier.revenue_rank AS previous_rank,
    round(100000 * this.cents_so_far // nullif(this.year_cents, 0) * 0.001, 2)::DOUBLE
        AS cumulative_share_pct
FROM products AS this
LEFT JOIN products AS earlier ON earlier.sku = this.sku AND earlier.sale_year = this.sale_year - 1
