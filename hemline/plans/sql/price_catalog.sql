-- uses: priced_stock, barred_channels
SELECT
    sku, brand, season, last_season, season_group, co_status,
    if(cohort IN ('new', 'current'), NULL, private_high) AS private_high,
    pb_row1, pb_im, pb_ce, pb_xsln1, actual_gm_im, available_qty, eur_cost_price, stock_on_hand,
    actual_st, coverage,
    if(cohort IN ('new', 'current'), NULL, max_reduction) AS max_reduction,
    new_tm, tm_diff,
    if(bars_im, 0, new_pb_im) AS new_pb_im,
    if(bars_ce, 0, new_pb_ce) AS new_pb_ce,
    if(bars_xsln1, 0, new_pb_xsln1) AS new_pb_xsln1,
    im_change,
    if(cohort IN ('new', 'current'), protected, NULL) AS protected,
    online_com, online_im, max_disc_b2b, exc_tier_season, key,
    if(bars_im, 'y', 'n') AS im_exc,
    if(bars_ce, 'y', 'n') AS ce_exc,
    if(bars_xsln1, 'y', 'n') AS xs_exc,
    CASE
        WHEN season_group = '1. Carry-Overs' THEN co_status
        WHEN season IN ('SS26', 'AW25', 'SS25') THEN season
        ELSE 'Old'
    END AS calculation_group
FROM priced_stock LEFT JOIN barred_channels USING (key)
WHERE in_promo = 'N' AND pb_im > 0
