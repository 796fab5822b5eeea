SELECT
    sale_date, sale_year, sale_month, sale_quarter, day_of_week, day_type,
    week_start, month_start, quarter_start, quarter_label,
    sku, sku_name, product_family, price_tier, sku_price,
    channel, city, payment_method, is_returned, is_event_day, delivery_charges,
    if(is_returned, 0, sku_price)::DECIMAL(13, 2) AS gross_revenue,
    if(is_returned, 0, sku_price + delivery_charges)::DECIMAL(13, 2) AS total_revenue,
    if(is_returned, sku_price, 0)::DECIMAL(13, 2) AS refund_amount,
    1 AS units_sold,
    _row_id
FROM $sales_cleaned AS sales
LEFT JOIN $sku_details_cleaned AS products USING (sku)
