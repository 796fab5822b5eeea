SELECT
    count(*) AS total_rows,
    count(DISTINCT date) AS unique_dates,
    count(DISTINCT sku) AS unique_skus,
    count(DISTINCT city) AS unique_cities,
    total_rows - count(date) AS null_date,
    total_rows - count(sku) AS null_sku,
    total_rows - count(city) AS null_city,
    total_rows - count(payment_method) AS null_payment,
    min(date) AS earliest_date,
    max(date) AS latest_date
FROM sales_raw
