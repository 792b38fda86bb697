-- uses: price_catalog, price_resellers
SELECT dataset, sku, price_list, round(price * 100) / 100 AS price
FROM (
    SELECT 'all' AS dataset, sku, price_list, price
    FROM price_catalog UNPIVOT INCLUDE NULLS (price FOR price_list IN (COLUMNS('^new_pb_')))
    UNION ALL
    SELECT 'resellers', sku, price_list, price
    FROM price_resellers UNPIVOT INCLUDE NULLS (price FOR price_list IN (COLUMNS('_new$')))
)
