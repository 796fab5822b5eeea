WITH marked AS (
    SELECT *, return_rate_pct = max(return_rate_pct) OVER same_side AS is_worst
    FROM $event_return_analysis
    WINDOW same_side AS (PARTITION BY product_family, is_event_day)
)
SELECT
    product_family,
    max(return_rate_pct) FILTER (is_event_day) AS return_rate_event_day,
    max(return_rate_pct) FILTER (NOT is_event_day) AS return_rate_non_event,
    round(return_rate_event_day - return_rate_non_event, 2) AS return_rate_uplift,
    sum(if(is_worst AND is_event_day, transactions, 0))::BIGINT AS event_day_support,
    sum(if(is_worst AND NOT is_event_day, transactions, 0))::BIGINT AS non_event_support
FROM marked
GROUP BY 1
