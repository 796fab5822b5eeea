WITH checked AS (
    SELECT city, month_start, delivery_charges::BIGINT - if(channel = 'Online', 500, 0) AS excess
    FROM $sales_cleaned
    WHERE channel IN ('Online', 'In-Store') AND delivery_charges IS NOT NULL
)
SELECT
    city, month_start,
    count(*) AS checked_sales,
    count(*) FILTER (excess <> 0) AS wrong_sales,
    sum(if(excess > 0, excess, 0))::BIGINT AS overcharged,
    sum(if(excess < 0, -excess, 0))::BIGINT AS undercharged
FROM checked
GROUP BY 1, 2
HAVING wrong_sales > 0
