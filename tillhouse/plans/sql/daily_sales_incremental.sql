-- The daily mart, rebuilt with the merged sales in the place of the raw ones.
WITH merged AS $sales_upsert
SELECT * FROM (
    WITH sales_raw AS (FROM merged)
    SELECT * FROM $daily_sales
)
