SELECT
    city, week_start,
    count(*) AS transactions,
    sum(greatest(delivery_anomaly, cod_instore_anomaly))::BIGINT AS flagged,
    sum(delivery_anomaly)::BIGINT AS delivery_anomalies,
    sum(cod_instore_anomaly)::BIGINT AS cod_anomalies,
    round(100000 * flagged // transactions * 0.001, 2)::DOUBLE AS flagged_pct
FROM $sales_cleaned
GROUP BY 1, 2
HAVING flagged >= 3 AND 10 * flagged >= transactions
