-- Every row of sku_details_raw, with all its columns, cleaned and classified.
WITH priced AS (
    SELECT * REPLACE (
        upper(rtrim(sku, ' ')) AS sku,
        CASE
            WHEN regexp_full_match(replace(sku_price, ',', ''), ' *[+-]?(\d+\.?\d*|\.\d+) *')
                THEN try_cast(replace(sku_price, ',', '') AS DECIMAL(10, 2))
        END AS sku_price
    )
    FROM sku_details_raw
),
-- Each family with its first and last product code.
families (family, first_sku, last_sku) AS (
    VALUES
        ('Charger', 'SKU0001', 'SKU0002'),
        ('Mouse', 'SKU0003', 'SKU0004'),
        ('Earbuds', 'SKU0005', 'SKU0006'),
        ('Speaker', 'SKU0007', 'SKU0008'),
        ('Power Bank', 'SKU0009', 'SKU0010'),
        ('Smartwatch', 'SKU0011', 'SKU0013'),
        ('Fitness Band', 'SKU0014', 'SKU0015'),
        ('Headphones', 'SKU0016', 'SKU0017'),
        ('USB Hub', 'SKU0018', 'SKU0019'),
        ('Desk Lamp', 'SKU0020', 'SKU0020')
)
SELECT
    priced.*,
    coalesce(family, 'Unknown') AS product_family,
    if(sku_price < 3000, 'Budget', if(sku_price < 8000, 'Mid-Range', 'Premium')) AS price_tier
FROM priced
LEFT JOIN families ON sku BETWEEN first_sku AND last_sku AND regexp_full_match(sku, 'SKU\d{4}')
