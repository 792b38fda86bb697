-- uses: in_season_stock
SELECT
    cohort, sku, season_group, actual_gm_im, weeks_behind_st, eos_tm, max_reduction, tm_margin,
    tm_margin_week, tm_reduction, new_tm, tm_diff
FROM in_season_stock
