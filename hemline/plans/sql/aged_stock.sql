-- Last season's and older stock with its new margin. A band is [margin, step]; a null margin holds.
-- uses: scoped_stock
SELECT
    *,
    coalesce(band[1], actual_gm_im) AS calculated_tm,
    band[2] * (step_percent / 100) AS max_reduction,
    actual_gm_im + max_reduction AS one_step,
    if(calculated_tm > one_step, calculated_tm, one_step) AS stepped,
    cohort = 'old' AND actual_gm_im < calculated_tm AS lifted,
    if(stepped < actual_gm_im OR lifted, stepped, actual_gm_im) AS moved,
    if(pb_im > 0, moved, calculated_tm) AS new_tm,
    nullif(new_tm - actual_gm_im, 'NaN') AS tm_diff
FROM (
    SELECT
        *,
        CASE
            WHEN season_group = '3. Seasonal' AND actual_st < 0.30
                THEN if(cohort = 'last', [-0.15, -0.15], [-0.35, -0.15])
            WHEN season_group = '3. Seasonal' AND actual_st < 0.60
                THEN if(cohort = 'last', [-0.13, -0.10], [-0.30, -0.15])
            WHEN season_group = '3. Seasonal' AND actual_st < 0.95
                THEN if(cohort = 'last', [-0.10, -0.10], [-0.25, -0.10])
            WHEN season_group = '2. Seasonal no MD' AND actual_st < 0.25
                THEN if(cohort = 'last', [-0.07, -0.10], [-0.25, -0.15])
            WHEN season_group = '2. Seasonal no MD' AND actual_st < 0.40
                THEN if(cohort = 'last', [-0.05, -0.10], [-0.20, -0.10])
            WHEN season_group = '2. Seasonal no MD' AND actual_st < 0.85
                THEN if(cohort = 'last', [-0.02, -0.10], [-0.15, -0.10])
            WHEN season_group IN ('3. Seasonal', '2. Seasonal no MD') AND actual_st <= 1
                THEN [NULL, 0]
            ELSE [0, 0]
        END::DOUBLE[] AS band
    FROM scoped_stock
    WHERE cohort IN ('last', 'old')
)
