WITH cells AS (
    SELECT
        grouping(product_family) = 1 AS is_total,
        product_family,
        count(*) FILTER (is_event_day AND is_returned) AS a,
        count(*) FILTER (is_event_day AND NOT is_returned) AS b,
        count(*) FILTER (NOT is_event_day AND is_returned) AS c,
        count(*) FILTER (NOT is_event_day AND NOT is_returned) AS d
    FROM $sales_enriched
    WHERE is_event_day IS NOT NULL AND is_returned IS NOT NULL
    GROUP BY ROLLUP (product_family)
)
SELECT
    is_total, product_family,
    a AS event_returned, b AS event_kept, c AS other_returned, d AS other_kept,
    (a * d - b * c) / nullif(sqrt((a + b)::DOUBLE * (c + d) * (a + c) * (b + d)), 0) AS phi,
    (a + b + c + d) * phi * phi AS chi_square,
    if(phi IS NULL, NULL, a * d / nullif(b * c, 0)) AS odds_ratio,
    coalesce(chi_square > 3.841, false) AS significant
FROM cells
