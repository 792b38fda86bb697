-- uses: priced_stock
SELECT
    sku, brand, ff_brand_cluster, season, last_season, season_group, co_status, private_high,
    online_com, online_im, actual_st, eur_cost_price, pb_im, pb_ce, pb_xsln1, pb_row1, pb_gb,
    actual_gm_im, available_qty, stock_on_hand, coverage, calculated_tm, max_reduction, new_tm,
    tm_diff, in_promo, promo_exc, new_pb_im, new_pb_ce, new_pb_xsln1, im_change
FROM priced_stock
WHERE in_promo = 'N' AND cohort = 'carryover'
