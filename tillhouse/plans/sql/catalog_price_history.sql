WITH daily AS (
    SELECT DISTINCT ON (sku, valid_from) sku, _loaded_at::DATE AS valid_from, sku_price, price_tier
    FROM $cleaned_price_notices
    WHERE sku IS NOT NULL AND sku_price IS NOT NULL AND _loaded_at IS NOT NULL
    ORDER BY sku, valid_from, _loaded_at DESC, revision_id DESC
),
changes AS (
    SELECT *, lag(sku_price) OVER (PARTITION BY sku ORDER BY valid_from) AS previous_price
    FROM daily
    QUALIFY sku_price IS DISTINCT FROM previous_price
)
SELECT
    sku,
    valid_from,
    lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from) AS valid_to,
    sku_price, price_tier, previous_price
FROM changes
