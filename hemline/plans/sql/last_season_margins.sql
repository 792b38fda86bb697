-- uses: aged_stock
SELECT
    sku, season, season_group, pb_im, actual_st, actual_gm_im, calculated_tm, max_reduction, new_tm,
    tm_diff
FROM aged_stock
WHERE cohort = 'last'
