-- The raw sales after a load from the staging table, without their ids, which come in any order.
SELECT
    date::VARCHAR AS date,
    sku, channel, city, payment_method,
    return_flag::INT::VARCHAR AS return_flag,
    event_flag::INT::VARCHAR AS event_flag,
    delivery_charges::VARCHAR AS delivery_charges,
    'sales.csv' AS _source_file
FROM sales_staging
