SELECT
    _row_id,
    coalesce(
        MAP {'online': 'Online', 'instore': 'In-Store'}[lower(rtrim(channel, ' '))], 'Unknown'
    ) AS channel,
    coalesce(rtrim(city, ' '), 'Unknown') AS city,
    coalesce(
        MAP {'cash': 'Cash', 'card': 'Card', 'cod': 'COD', 'bt': 'Bank Transfer'}
            [lower(rtrim(payment_method, ' '))],
        'Other'
    ) AS payment_method,
    flags[1] AS is_returned,
    flags[2] AS is_event_day,
    charge AS delivery_charges
FROM $parsed_sales
WHERE sale_date IS NOT NULL AND sku IS NOT NULL
