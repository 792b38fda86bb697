-- uses: feed_rows, promo_discounts
SELECT
    sku,
    coalesce(n_promo, 0) AS n_promo,
    coalesce(n_barred, 0) AS n_promo_exc,
    if(n_promo > 0, 'Y', 'N') AS in_promo,
    if(n_barred > 0, 'Y', 'N') AS promo_exc,
    max_disc_b2b
FROM (SELECT DISTINCT sku FROM feed_rows WHERE sku IS NOT NULL)
LEFT JOIN promo_discounts USING (sku)
LEFT JOIN (SELECT sku, count(*) AS n_barred FROM promo_exclusions GROUP BY sku) USING (sku)
