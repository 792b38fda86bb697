-- uses: scoped_stock, promo_discounts
SELECT cohort, sku, issue, max_disc_b2b, promo_price, pb_im, eur_cost_price
FROM (
    SELECT
        *,
        max_disc_b2b >= 0 AND max_disc_b2b < 1 AS usable,
        least(round(pb_row1 / 1.22 * (1 - max_disc_b2b)), pb_row1 / 1.22) AS promo_price,
        unnest([
            if(sku IN (SELECT sku FROM promo_exclusions), 'barred', NULL),
            if(usable, NULL, 'bad_discount'),
            if(usable AND promo_price < eur_cost_price, 'below_cost', NULL),
            if(usable AND pb_im > 0 AND promo_price >= pb_im, 'no_saving', NULL)
        ]) AS issue
    FROM scoped_stock JOIN promo_discounts USING (sku)
)
WHERE issue IS NOT NULL
