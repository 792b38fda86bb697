-- The latest upsert or delete of each SKU.
SELECT *
FROM product_changes
WHERE sku IS NOT NULL AND op IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY changed_at DESC, change_id DESC) = 1
