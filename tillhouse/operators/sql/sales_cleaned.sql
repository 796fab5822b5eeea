SELECT
    calendar.*,
    sku,
    normalized.* EXCLUDE (_row_id),
    coalesce(delivery_charges <> MAP {'In-Store': 0, 'Online': 500}[channel], false)::INT
        AS delivery_anomaly,
    (channel = 'In-Store' AND payment_method = 'COD')::INT AS cod_instore_anomaly,
    _row_id
FROM $valid_sales AS kept
JOIN $normalized_sales AS normalized USING (_row_id)
JOIN $sale_calendar AS calendar USING (sale_date)
