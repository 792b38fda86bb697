-- uses: priced_stock, reseller_candidates
SELECT cohort, count(sku) AS n_skus
FROM (
    SELECT cohort, sku FROM priced_stock WHERE in_promo = 'N'
    UNION ALL SELECT 'resellers', sku FROM reseller_candidates
    UNION ALL SELECT unnest(['new', 'current', 'last', 'old', 'carryover', 'resellers']), NULL
)
GROUP BY cohort
