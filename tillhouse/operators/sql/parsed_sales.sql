-- Every raw sale with the date, flags and charge that its text stands for; null where unreadable.
SELECT
    *,
    CASE WHEN NOT regexp_matches(trim(date, ' '), '^0000|/0000') THEN CASE
        WHEN regexp_full_match(trim(date, ' '), '\d{4}-\d\d?-\d\d?')
            THEN try_strptime(trim(date, ' '), '%Y-%m-%d')
        WHEN regexp_full_match(trim(date, ' '), '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
            THEN try_strptime(trim(date, ' '), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(trim(date, ' '), '\d{4}/\d\d?/\d\d?')
            THEN try_strptime(trim(date, ' '), '%Y/%m/%d')
        WHEN regexp_full_match(trim(date, ' '), '\d{8}')
            THEN try_strptime(trim(date, ' '), '%Y%m%d')
        WHEN regexp_full_match(trim(date, ' '), '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(trim(date, ' '), '%m/%d/%Y')
    END END::DATE AS sale_date,
    list_transform(
        [return_flag, event_flag],
        lambda flag: CASE
            WHEN lower(trim(flag, ' ')) IN ('true', 'false') THEN lower(trim(flag, ' ')) = 'true'
            WHEN regexp_full_match(flag, ' *[+-]?\d+ *') THEN try_cast(flag AS INT) <> 0
        END
    ) AS flags,
    CASE
        WHEN regexp_full_match(delivery_charges, ' *[+-]?\d+ *')
            THEN try_cast(delivery_charges AS INT)
    END AS charge
FROM sales_raw
