SELECT *
FROM $channel_summaries
WHERE sale_month IS NOT NULL
ORDER BY sale_year, sale_month
