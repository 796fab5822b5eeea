SELECT * EXCLUDE (_row_id)
FROM $enriched_sales_with_ids
