SELECT
    city, channel,
    count(*) AS sales_counted,
    list_sort(list(total_revenue))[(50 * count(*) + 99) // 100] AS p50,
    list_sort(list(total_revenue))[(90 * count(*) + 99) // 100] AS p90,
    list_sort(list(total_revenue))[(99 * count(*) + 99) // 100] AS p99
FROM $sales_enriched
WHERE is_returned IS NOT true AND total_revenue IS NOT NULL
GROUP BY 1, 2
