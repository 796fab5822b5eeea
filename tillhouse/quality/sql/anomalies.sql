SELECT
    _row_id, sale_date, sku, channel, city, payment_method, delivery_charges,
    CASE
        WHEN delivery_anomaly = 0 THEN 'COD payment used for in-store transaction'
        WHEN channel = 'In-Store' THEN 'In-store order has non-zero delivery charge'
        ELSE 'Online order has unexpected delivery charge'
    END AS anomaly_reason
FROM $sales_cleaned
WHERE delivery_anomaly + cod_instore_anomaly > 0
