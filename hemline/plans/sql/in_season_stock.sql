-- In-season stock with its new margin.
-- uses: paced_stock
SELECT
    *,
    nullif(round_even((actual_gm_im - tm_reduction) * 1000, 0) / 1000, 'NaN') AS lowered,
    if(actual_gm_im >= lowered, lowered, actual_gm_im) AS not_raised,
    if(not_raised >= eos_tm, not_raised, eos_tm) AS new_tm,
    nullif(new_tm - actual_gm_im, 'NaN') AS tm_diff
FROM (
    SELECT
        *,
        CASE WHEN season_group = '3. Seasonal'
            THEN if(cohort = 'new', 0, -0.05)
            ELSE if(cohort = 'new', 0.10, 0.05)
        END::DOUBLE AS eos_tm,
        if(cohort = 'new', 0.05, 0.10)::DOUBLE * (step_percent / 100) AS max_reduction,
        actual_gm_im - eos_tm AS tm_margin,
        nullif(tm_margin / ((current_season_end - calc_date) / 7), 'NaN') AS tm_margin_week,
        nullif(weeks_behind_st * tm_margin_week, 'NaN') AS cut,
        if(max_reduction < cut, max_reduction, cut) AS tm_reduction
    FROM paced_stock
)
