SELECT * EXCLUDE (sale_month)
FROM $channel_summaries
WHERE sale_month IS NULL
ORDER BY sale_year, channel
