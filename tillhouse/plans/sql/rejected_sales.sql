SELECT
    _row_id, date, sku, channel, city, payment_method, return_flag, event_flag, delivery_charges,
    _source_file,
    if(date IS NULL, 'missing_date', if(sale_date IS NULL, 'unreadable_date', 'missing_sku'))
        AS reject_reason
FROM $parsed_sales
WHERE sale_date IS NULL OR sku IS NULL
