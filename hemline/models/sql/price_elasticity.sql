-- uses: archived_prices, counted_moves
WITH observations AS (
    SELECT listing.sku, pb_im_arc, ln(pb_im_arc) AS x, ln(1 + coalesce(sum(qty), 0)) AS y
    FROM archived_prices listing
    LEFT JOIN (FROM counted_moves WHERE kind = 'sale') sale
        ON sale.sku = listing.sku AND moved_on >= calc_date AND moved_on < calc_date + 7
    WHERE pb_im_arc > 0
    GROUP BY listing.sku, calc_date, pb_im_arc
),
centred AS (
    SELECT sku, x - avg(x) OVER own AS x, y - avg(y) OVER own AS y
    FROM observations
    WINDOW own AS (PARTITION BY sku)
    QUALIFY count(DISTINCT pb_im_arc) OVER own > 1
)
SELECT
    subcat, count(DISTINCT sku) AS n_skus, count(*) AS n_obs,
    nullif(sum(x * y) / sum(x * x), 'NaN') AS elasticity
FROM centred JOIN (SELECT sku, max(lower(subcat)) AS subcat FROM products GROUP BY sku) USING (sku)
WHERE subcat IS NOT NULL
GROUP BY subcat
