SELECT sale_year, * EXCLUDE (sale_year, quarter_label, transactions)
FROM $city_performance
