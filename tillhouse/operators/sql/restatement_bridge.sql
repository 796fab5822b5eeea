WITH updated AS (SELECT * FROM $sales_upsert WHERE change <> 'kept'),
before AS (SELECT * FROM $enriched_sales_with_ids SEMI JOIN updated USING (_row_id)),
after AS (
    WITH sales_raw AS (FROM updated)
    SELECT * FROM $enriched_sales_with_ids
),
reasons AS (
    SELECT
        _row_id,
        CASE
            WHEN change = 'inserted' THEN 'late_sale'
            WHEN _row_id NOT IN (SELECT _row_id FROM before) THEN 'repaired'
            WHEN _row_id NOT IN (SELECT _row_id FROM after) THEN 'voided'
            WHEN _row_id IN (
                SELECT _row_id FROM after WHERE is_returned
                EXCEPT SELECT _row_id FROM before WHERE is_returned
            ) THEN 'returned'
            ELSE 'corrected'
        END AS reason
    FROM updated
)
SELECT
    month_start,
    reason,
    sum(weight)::BIGINT AS transactions_change,
    coalesce(sum(weight * total_revenue), 0) AS revenue_change,
    coalesce(sum(weight * refund_amount), 0) AS refunds_change
FROM (SELECT *, -1 AS weight FROM before UNION ALL SELECT *, 1 FROM after)
JOIN reasons USING (_row_id)
GROUP BY 1, 2
