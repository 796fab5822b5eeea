-- Every price notice, with all its columns, cleaned like a catalogue row.
WITH sku_details_raw AS (FROM sku_revisions)
SELECT * FROM $cleaned_products
