-- uses: paced_stock
SELECT
    cohort, sku, season_group, adjusted_date, actual_st, eos_st_goal, possible_weeks,
    goal_perc_st_weekly, online_weeks, target, weeks_behind_st
FROM paced_stock
