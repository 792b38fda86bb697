-- uses: in_season_summaries
SELECT * EXCLUDE (cohort) FROM in_season_summaries WHERE cohort = 'current'
