WITH merged AS $sales_upsert
SELECT
    month_start, channel,
    count(*) AS transactions,
    count(*) FILTER (is_returned) AS returns,
    sum(total_revenue) AS total_revenue,
    sum(refund_amount) AS total_refunds
FROM (
    WITH sales_raw AS (FROM merged)
    SELECT * FROM $sales_enriched
)
GROUP BY 1, 2
