-- uses: covered_stock
SELECT 'drop_continuing' AS variant, sku, co_status, coverage
FROM covered_stock
WHERE co_status IS NULL OR co_status NOT IN ('Existing CO', 'New CO')
UNION ALL
SELECT 'overstocked_existing', sku, co_status, coverage
FROM covered_stock
WHERE co_status IS DISTINCT FROM 'Existing CO' OR coverage > 56
