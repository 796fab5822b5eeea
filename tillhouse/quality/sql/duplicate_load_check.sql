WITH files AS (
    SELECT
        _source_file,
        count(*) AS row_count,
        min(_row_id) AS first_row_id,
        list_sort(list(
            [date, sku, channel, city, payment_method, return_flag, event_flag, delivery_charges]
        )) AS content
    FROM sales_raw
    WHERE _source_file IS NOT NULL
    GROUP BY 1
)
SELECT
    _source_file,
    first_value(_source_file) OVER (PARTITION BY content ORDER BY first_row_id) AS copy_of,
    row_count,
    first_row_id
FROM files
QUALIFY copy_of <> _source_file
