WITH sales AS $sales_cleaned,
days AS (SELECT sale_date, count(*) AS n FROM sales GROUP BY 1),
gaps AS (
    SELECT
        sku,
        sale_date + 1 AS gap_start,
        lead(sale_date) OVER (PARTITION BY sku ORDER BY sale_date) - 1 AS gap_end,
        sum(count(*)) OVER (PARTITION BY sku) / (SELECT count(*) FROM sales) AS share
    FROM sales
    WHERE sku IN (SELECT sku FROM $sku_details_cleaned)
    GROUP BY sku, sale_date
)
SELECT
    sku, gap_start, gap_end,
    (gap_end - gap_start + 1)::INT AS gap_days,
    share * (SELECT coalesce(sum(n), 0) FROM days WHERE sale_date BETWEEN gap_start AND gap_end)
        AS missed_sales
FROM gaps
WHERE gap_end - gap_start >= 6
