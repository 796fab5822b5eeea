SELECT
    month_start,
    sales.sku,
    count(*) AS transactions,
    count(*) - count(sku_price) AS unpriced_sales,
    sum(if(is_returned, 0, sku_price)) AS gross_revenue,
    sum(if(is_returned, 0, sku_price + delivery_charges)) AS total_revenue,
    sum(if(is_returned, sku_price, 0)) AS total_refunds
FROM $sales_cleaned AS sales
LEFT JOIN $catalog_price_history AS periods
    ON periods.sku = sales.sku
    AND valid_from <= sale_date
    AND (valid_to IS NULL OR sale_date < valid_to)
GROUP BY 1, 2
