SELECT _row_id, sale_date, upper(rtrim(sku, ' ')) AS sku
FROM $parsed_sales
WHERE sale_date IS NOT NULL AND sku IS NOT NULL
