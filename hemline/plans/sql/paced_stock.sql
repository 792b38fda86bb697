-- In-season stock measured against its sell-through plan.
-- uses: started_stock
SELECT
    *,
    CASE season_group
        WHEN '3. Seasonal' THEN if(cohort = 'new', 0.60, 0.85)
        WHEN '2. Seasonal no MD' THEN if(cohort = 'new', 0.55, 0.75)
    END::DOUBLE AS eos_st_goal,
    (if(cohort = 'new', new_season_end, current_season_end) - adjusted_date) / 7 AS possible_weeks,
    eos_st_goal / possible_weeks AS goal_perc_st_weekly,
    round((calc_date - adjusted_date) / 7) AS online_weeks,
    nullif(goal_perc_st_weekly * online_weeks, 'NaN') AS target,
    if(actual_st > target, 0, nullif((target - actual_st) / goal_perc_st_weekly, 'NaN'))
        AS weeks_behind_st
FROM started_stock
