WITH entries(lookup, book, lookup_key, value) AS (
    SELECT 'pricebooks', book, sku, if(isnan(amount), NULL, amount) FROM pricebooks
    UNION ALL SELECT 'promos', NULL, sku, if(isnan(max_disc_b2b), NULL, max_disc_b2b) FROM promos
    UNION ALL
    SELECT 'variable_costs', NULL, price_column, if(isnan(total), NULL, total) FROM variable_costs
    UNION ALL SELECT 'protected_subcats', NULL, brand_subcat, protected::INT FROM protected_subcats
)
SELECT
    lookup,
    book,
    lookup_key,
    count(*) AS n_rows,
    count(*) - count(value) AS n_missing,
    count(DISTINCT value) AS n_values,
    min(value) AS min_value,
    max(value) AS max_value,
    n_values > 1 OR (n_values = 1 AND n_missing > 0) AS conflicting
FROM entries
WHERE lookup_key IS NOT NULL
GROUP BY lookup, book, lookup_key
HAVING count(*) > 1
