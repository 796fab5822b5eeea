SELECT
    _row_id, sale_date, sku, sku_name, product_family, price_tier, sku_price,
    channel, city, payment_method, is_returned, is_event_day, delivery_charges,
    gross_revenue, total_revenue, refund_amount
FROM $enriched_sales_with_ids
