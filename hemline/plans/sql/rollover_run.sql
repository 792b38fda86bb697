-- The seasonal feed under the next half-year's calendar.
-- uses: default_run
SELECT
    * REPLACE (
        DATE '2026-08-04' AS calc_date,
        'AW26' AS new_season,
        DATE '2026-11-01' AS new_season_end,
        'SS26' AS current_season,
        DATE '2026-10-01' AS current_season_end,
        'AW25' AS previous_season,
        'SS27' AS future_season
    )
FROM default_run
WHERE feed = 'products'
