WITH products AS (
    SELECT
        product_family, sku, sku_name,
        sum(s.total_revenue) AS total_revenue,
        sum(sum(s.total_revenue)) OVER (PARTITION BY product_family) AS family_revenue,
        (10000000 * sum(s.total_revenue))::BIGINT AS scaled,
        (100 * sum(sum(s.total_revenue)) OVER ())::BIGINT AS all_cents
    FROM $sales_enriched AS s
    GROUP BY 1, 2, 3
)
SELECT
    * EXCLUDE (scaled, all_cents),
    round(scaled // nullif(100 * family_revenue, 0)::BIGINT * 0.001, 2)::DOUBLE
        AS share_of_family_pct,
    round(scaled // nullif(all_cents, 0) * 0.001, 2)::DOUBLE AS share_of_total_pct
FROM products
