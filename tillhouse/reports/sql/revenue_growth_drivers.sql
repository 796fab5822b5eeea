WITH segments AS (
    SELECT sale_year, city, product_family, count(*) AS n, sum(total_revenue) AS earned
    FROM $sales_enriched
    GROUP BY 1, 2, 3
),
pairs AS (
    SELECT
        coalesce(this.sale_year, earlier.sale_year + 1) AS sale_year,
        coalesce(this.city, earlier.city) AS city,
        coalesce(this.product_family, earlier.product_family) AS product_family,
        coalesce(this.n, 0) AS transactions,
        coalesce(earlier.n, 0) AS previous_transactions,
        coalesce(this.earned, 0) AS revenue,
        coalesce(earlier.earned, 0) AS previous_revenue
    FROM segments AS this
    FULL JOIN segments AS earlier
        ON earlier.sale_year + 1 = this.sale_year
        AND earlier.city = this.city
        AND earlier.product_family IS NOT DISTINCT FROM this.product_family
)
SELECT
    *,
    revenue - previous_revenue AS revenue_change,
    coalesce(
        round(
            (transactions - previous_transactions) * (1000 * previous_revenue)::BIGINT
            // nullif(previous_transactions, 0) * 0.001,
            2
        ),
        revenue_change
    ) AS volume_effect,
    revenue_change - volume_effect AS value_effect
FROM pairs
WHERE sale_year IN (SELECT sale_year FROM segments INTERSECT SELECT sale_year + 1 FROM segments)
