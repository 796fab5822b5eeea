SELECT
    anomaly_reason,
    count(*) AS occurrences,
    round(10000000 * count(*) // (SELECT count(*) FROM $valid_sales) * 0.00001, 4)::DOUBLE
        AS pct_of_total
FROM $anomalies
GROUP BY 1
ORDER BY 2 DESC
