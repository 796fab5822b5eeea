WITH sales AS (
    SELECT _row_id, raw, cleaned
    FROM $normalized_sales AS cleaned
    JOIN sales_raw AS raw USING (_row_id)
),
checked (column_name, _row_id, malformed) AS (
    SELECT 'return_flag', _row_id, trim(raw.return_flag, ' ') <> '' AND cleaned.is_returned IS NULL
    FROM sales
    UNION ALL
    SELECT 'event_flag', _row_id, trim(raw.event_flag, ' ') <> '' AND cleaned.is_event_day IS NULL
    FROM sales
    UNION ALL
    SELECT
        'delivery_charges', _row_id,
        trim(raw.delivery_charges, ' ') <> '' AND cleaned.delivery_charges IS NULL
    FROM sales
    UNION ALL
    SELECT 'sku_price', _row_id, trim(raw.sku_price, ' ') <> '' AND cleaned.sku_price IS NULL
    FROM $cleaned_products AS cleaned
    JOIN sku_details_raw AS raw USING (_row_id)
)
SELECT
    column_name,
    count(_row_id) AS checked_rows,
    count(*) FILTER (malformed) AS malformed_rows,
    min(_row_id) FILTER (malformed) AS first_row_id,
    NOT EXISTS (FROM checked WHERE malformed) AS load_accepted
FROM (VALUES ('return_flag'), ('event_flag'), ('delivery_charges'), ('sku_price')) t (column_name)
LEFT JOIN checked USING (column_name)
GROUP BY 1
