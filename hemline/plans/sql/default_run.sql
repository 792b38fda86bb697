-- Feed rows beside the settings of the default run.
-- uses: feed_rows
SELECT
    *,
    DATE '2026-02-03' AS calc_date,
    'SS26' AS new_season,
    DATE '2026-05-01' AS new_season_end,
    'AW25' AS current_season,
    DATE '2026-04-01' AS current_season_end,
    'SS25' AS previous_season,
    'AW26' AS future_season,
    false AS admit_restricted,
    100 AS step_percent
FROM feed_rows
