-- The rows of all five lookups.
SELECT
    lookup, lookup_key, season_rank, tier,
    if(isnan(max_disc_b2b), NULL, max_disc_b2b) AS max_disc_b2b,
    if(isnan(max_disc_private), NULL, max_disc_private) AS max_disc_private,
    chameleon_flag,
    if(isnan(total), NULL, total) AS total,
    protected
FROM (
    SELECT 'promos' AS lookup, sku AS lookup_key, * FROM promos WHERE sku IS NOT NULL
    UNION ALL BY NAME
    SELECT 'promo_exclusions' AS lookup, sku AS lookup_key
    FROM promo_exclusions
    WHERE sku IS NOT NULL
    UNION ALL BY NAME
    SELECT 'brand_exclusions' AS lookup, brand AS lookup_key, * FROM brand_exclusions
    UNION ALL BY NAME
    SELECT 'variable_costs' AS lookup, price_column AS lookup_key, * FROM variable_costs
    UNION ALL BY NAME
    SELECT 'protected_subcats' AS lookup, brand_subcat AS lookup_key, * FROM protected_subcats
)
