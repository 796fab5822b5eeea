WITH sides AS (
    SELECT
        grouping(product_family) = 1 AS is_total,
        product_family,
        count(*) FILTER (is_event_day) AS event_transactions,
        count(*) FILTER (NOT is_event_day) AS non_event_transactions,
        sum(total_revenue) FILTER (is_event_day) AS event_revenue,
        sum(total_revenue) FILTER (NOT is_event_day) AS non_event_revenue,
        sum(refund_amount) FILTER (is_event_day) AS event_refunds,
        sum(refund_amount) FILTER (NOT is_event_day) AS non_event_refunds,
        (sum(is_returned::INT) FILTER (is_event_day))::BIGINT AS on_event,
        (sum(is_returned::INT) FILTER (NOT is_event_day))::BIGINT AS off_event,
        on_event * non_event_transactions - off_event * event_transactions AS excess
    FROM $sales_enriched
    GROUP BY ROLLUP (product_family)
)
SELECT
    * EXCLUDE (on_event, off_event, excess),
    round(100000 * on_event // event_transactions * 0.001, 2)::DOUBLE AS event_return_rate_pct,
    round(100000 * off_event // non_event_transactions * 0.001, 2)::DOUBLE
        AS non_event_return_rate_pct,
    round(100000 * excess // (event_transactions * non_event_transactions) * 0.001, 2)::DOUBLE
        AS uplift_points,
    round(100000 * excess // nullif(event_transactions * off_event, 0) * 0.001, 2)::DOUBLE
        AS uplift_pct
FROM sides
