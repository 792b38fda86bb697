-- uses: aged_summaries
SELECT * EXCLUDE (cohort) FROM aged_summaries WHERE cohort = 'last'
