-- One row per SKU in a promotion.
SELECT sku, count(*) AS n_promo, max(if(isnan(max_disc_b2b), NULL, max_disc_b2b)) AS max_disc_b2b
FROM promos
GROUP BY sku
