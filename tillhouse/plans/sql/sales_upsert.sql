SELECT DISTINCT ON (_row_id)
    _row_id, date, sku, channel, city, payment_method, return_flag, event_flag, delivery_charges,
    update_id,
    CASE
        WHEN update_id IS NULL THEN 'kept'
        WHEN _row_id IN (SELECT _row_id FROM sales_raw) THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM (FROM sales_raw UNION ALL BY NAME FROM sales_updates)
ORDER BY _row_id, update_id DESC NULLS LAST
