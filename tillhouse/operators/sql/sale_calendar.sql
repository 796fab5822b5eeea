SELECT
    sale_date,
    year(sale_date)::INT AS sale_year,
    month(sale_date)::INT AS sale_month,
    dayofyear(sale_date)::INT AS day_of_year,
    (dayofweek(sale_date) + 1)::INT AS day_of_week,
    quarter(sale_date)::INT AS sale_quarter,
    date_trunc('week', sale_date + 1)::DATE AS week_start,
    date_trunc('month', sale_date)::DATE AS month_start,
    date_trunc('quarter', sale_date)::DATE AS quarter_start,
    format('Q{} {}', quarter(sale_date), year(sale_date)) AS quarter_label,
    if(isodow(sale_date) > 5, 'Weekend', 'Weekday') AS day_type
FROM (SELECT DISTINCT sale_date FROM $valid_sales)
