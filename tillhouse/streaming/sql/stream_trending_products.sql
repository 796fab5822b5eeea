SELECT
    window_end - 6 AS window_start,
    window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, sku))::INT AS position,
    sku,
    count(*) AS transactions
FROM (SELECT sku, sale_date + unnest([0, 1, 2, 3, 4, 5, 6]) AS window_end FROM $valid_sales)
GROUP BY window_end, sku
QUALIFY position <= 5
