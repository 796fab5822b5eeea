SELECT
    city,
    count(*) FILTER (payment_method = 'Cash') AS cash_txns,
    count(*) FILTER (payment_method = 'Card') AS card_txns,
    count(*) FILTER (payment_method = 'COD') AS cod_txns,
    count(*) FILTER (payment_method = 'Bank Transfer') AS bt_txns
FROM $sales_enriched
GROUP BY 1
ORDER BY 1
