-- uses: revised_stock, promo_discounts
SELECT
    cohort, sku, season, season_group, eur_cost_price, new_tm,
    abs(max_reduction) AS max_reduction,
    new_tm - 0.05 AS target_cm
FROM revised_stock LEFT JOIN promo_discounts USING (sku)
WHERE cohort <> 'last'
    AND concat_ws(' ', private_high, private_medium, public_high) NOT LIKE '%dded%'
    AND coalesce(max_disc_b2b, 0) <= 0
