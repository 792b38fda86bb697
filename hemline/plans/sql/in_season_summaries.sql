-- The summaries of the new and the current season.
-- uses: priced_stock
SELECT
    cohort, sku, brand, ff_brand_cluster, season, season_group, protected, online_com, online_im,
    pb_im, pb_ce, pb_xsln1, pb_row1, pb_gb, actual_gm_im, available_qty, stock_on_hand, actual_st,
    eur_cost_price, online_weeks, target, eos_tm, goal_perc_st_weekly, weeks_behind_st,
    tm_reduction, new_tm, tm_diff, in_promo, promo_exc, new_pb_im, new_pb_ce, new_pb_xsln1,
    im_change
FROM priced_stock
WHERE in_promo = 'N' AND cohort IN ('new', 'current')
