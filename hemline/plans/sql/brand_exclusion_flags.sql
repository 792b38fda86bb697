-- uses: scoped_stock, barred_channels
SELECT
    sku, brand, season, last_season, exc_tier_season, key,
    if(bars_im, 'y', 'n') AS im_exc,
    if(bars_ce, 'y', 'n') AS ce_exc,
    if(bars_xsln1, 'y', 'n') AS xs_exc
FROM scoped_stock LEFT JOIN barred_channels USING (key)
