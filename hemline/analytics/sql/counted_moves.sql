-- Each valid move of the ledger once, with its UTC day and pricing week.
SELECT DISTINCT
    * REPLACE (nullif(unit_price, 'NaN') AS unit_price),
    (moved_at AT TIME ZONE 'UTC')::DATE AS moved_on,
    moved_on - ((isodow(moved_on) + 5) % 7)::INT AS week_start
FROM stock_moves
WHERE sku IS NOT NULL AND moved_at IS NOT NULL AND qty > 0 AND kind IN ('sale', 'return', 'receipt')
