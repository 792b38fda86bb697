-- The seasonal feed after its edits.
-- uses: winning_changes
SELECT 'products' AS feed, * FROM products ANTI JOIN winning_changes USING (sku)
UNION ALL BY NAME
SELECT 'products' AS feed, * FROM winning_changes WHERE op = 'upsert'
