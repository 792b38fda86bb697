-- What is priced, and under which settings.
-- uses: default_run
SELECT * FROM default_run
