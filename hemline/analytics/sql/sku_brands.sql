-- One lower-case brand per feed SKU.
-- uses: raw_rows
SELECT sku, max(lower(brand)) AS brand FROM raw_rows WHERE sku IS NOT NULL GROUP BY sku
