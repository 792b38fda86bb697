-- uses: raw_rows
WITH mentions(source, sku) AS (
    SELECT 'promos', sku FROM promos
    UNION ALL SELECT 'promo_exclusions', sku FROM promo_exclusions
    UNION ALL SELECT 'pricebooks', sku FROM pricebooks
    UNION ALL SELECT 'price_archive', sku FROM price_archive
    UNION ALL SELECT 'stock_moves', sku FROM stock_moves
),
spellings AS (
    SELECT trim(lower(sku), ' ') AS spelling, min(sku) AS likely_sku FROM raw_rows GROUP BY spelling
)
SELECT source, sku, count(*) AS n_rows, likely_sku
FROM mentions
ANTI JOIN raw_rows USING (sku)
LEFT JOIN spellings ON spelling = trim(lower(sku), ' ')
WHERE sku IS NOT NULL
GROUP BY source, sku, likely_sku
