SELECT
    is_event_day,
    is_returned,
    count(*) AS count,
    round(100000 * count(*) // (sum(count(*)) OVER same_flag)::BIGINT * 0.001, 2)::DOUBLE
        AS pct_within_event_group
FROM $sales_enriched
GROUP BY 1, 2
WINDOW same_flag AS (PARTITION BY is_event_day)
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
