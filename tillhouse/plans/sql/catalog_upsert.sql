SELECT DISTINCT ON (sku)
    sku, sku_name, sku_price, product_family, price_tier,
    _loaded_at AS loaded_at,
    if(revision_id IS NULL, 'catalog', 'revision') AS origin
FROM (FROM $cleaned_products UNION ALL BY NAME FROM $cleaned_price_notices)
WHERE sku IS NOT NULL
ORDER BY sku, _loaded_at DESC NULLS LAST, revision_id DESC NULLS LAST, _row_id DESC
