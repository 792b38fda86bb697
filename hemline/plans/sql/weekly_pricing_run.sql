-- uses: stacked_lookups, snapshot_pricebooks, scoped_stock, priced_stock, price_catalog
-- uses: reseller_candidates
WITH written(bundle, dataset) AS (
    SELECT 'lookups', lookup FROM stacked_lookups
    UNION ALL SELECT 'pricebooks', 'wide' FROM snapshot_pricebooks
    UNION ALL SELECT 'archive', 'prices' FROM price_catalog WHERE new_pb_im IS DISTINCT FROM 0
    UNION ALL SELECT 'detail', cohort FROM scoped_stock
    UNION ALL SELECT 'summary', cohort FROM priced_stock WHERE in_promo = 'N'
    UNION ALL SELECT unnest(['summary', 'upload']), 'all' FROM price_catalog
    UNION ALL SELECT unnest(['detail', 'summary', 'upload']), 'resellers' FROM reseller_candidates
),
datasets(bundle, dataset) AS (
    SELECT
        'lookups',
        unnest([
            'brand_exclusions', 'promos', 'promo_exclusions', 'variable_costs', 'protected_subcats'
        ])
    UNION ALL SELECT 'pricebooks', 'wide'
    UNION ALL SELECT 'archive', 'prices'
    UNION ALL SELECT 'detail', unnest(['new', 'current', 'last', 'old', 'carryover', 'resellers'])
    UNION ALL
    SELECT 'summary', unnest(['new', 'current', 'last', 'old', 'carryover', 'resellers', 'all'])
    UNION ALL SELECT 'upload', unnest(['all', 'resellers'])
)
SELECT bundle, dataset, count(written.bundle) AS n_rows
FROM datasets LEFT JOIN written USING (bundle, dataset)
GROUP BY bundle, dataset
