WITH notices AS (
    SELECT DISTINCT update_id, _row_id, _loaded_at::DATE AS return_date
    FROM (
        WITH sales_raw AS (FROM sales_updates)
        SELECT * FROM $parsed_sales
    )
    WHERE flags[1]
)
SELECT
    update_id, _row_id, sale_date, sku, city, return_date,
    (return_date - sale_date)::INT AS days_to_return
FROM notices
JOIN $sales_cleaned AS sales USING (_row_id)
WHERE is_returned IS NOT true AND days_to_return BETWEEN 0 AND 30
