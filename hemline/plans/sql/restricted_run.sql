-- The default run on restricted goods alone.
-- uses: default_run
SELECT * REPLACE (true AS admit_restricted) FROM default_run WHERE season_group = '4. Restricted'
