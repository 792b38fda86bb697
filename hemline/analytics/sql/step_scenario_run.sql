-- The default run once for each size of step.
-- uses: default_run
SELECT * REPLACE (unnest([50, 100, 150, 200]) AS step_percent) FROM default_run
