-- uses: scoped_stock, promo_discounts
SELECT
    cohort,
    sku,
    brand,
    stock_on_hand,
    if(n_promo > 0, 'Y', 'N') AS in_promo,
    if(sku IN (SELECT sku FROM promo_exclusions), 'Y', 'N') AS promo_exc,
    max_disc_b2b
FROM scoped_stock LEFT JOIN promo_discounts USING (sku)
