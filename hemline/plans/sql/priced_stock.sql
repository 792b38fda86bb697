-- All cohorts with their channel prices, promotion SKUs included.
-- uses: revised_stock, promo_discounts, protections
SELECT
    stock.*,
    'normal' AS ff_brand_cluster,
    protected,
    max_disc_b2b,
    if(n_promo > 0, 'Y', 'N') AS in_promo,
    if(barred, 'Y', 'N') AS promo_exc,
    nullif(
        CASE WHEN n_promo > 0
            THEN pb_row1 / 1.22 * (1 - max_disc_b2b)
            ELSE eur_cost_price / nullif(1 - new_tm, 0)
        END,
        'NaN'
    ) AS base,
    if(round(base) < pb_row1 / 1.22, round(base), pb_row1 / 1.22) AS new_pb_im,
    round(if(base < 600, base * 1.01 + 7.5, base + 17)) AS new_pb_ce,
    round(base) AS new_pb_xsln1,
    nullif(new_pb_im / pb_im - 1, 'NaN') AS im_change
FROM revised_stock stock
LEFT JOIN promo_discounts USING (sku)
LEFT JOIN (SELECT DISTINCT sku, true AS barred FROM promo_exclusions) USING (sku)
LEFT JOIN protections ON lower(brand) || lower(subcat_merch) = brand_subcat
WHERE new_tm IS NOT NULL OR cohort NOT IN ('last', 'old')
