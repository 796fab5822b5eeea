WITH sales AS (
    SELECT raw, cleaned FROM $sales_cleaned AS cleaned JOIN sales_raw AS raw USING (_row_id)
),
codes (field, written, sale_date) AS (
    SELECT 'channel', raw.channel, cleaned.sale_date
    FROM sales WHERE cleaned.channel = 'Unknown'
    UNION ALL
    SELECT 'payment_method', raw.payment_method, cleaned.sale_date
    FROM sales WHERE cleaned.payment_method = 'Other'
)
SELECT
    field,
    lower(rtrim(written, ' ')) AS code,
    count(*) AS transactions,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date
FROM codes
GROUP BY 1, 2
