-- The default run with each row's export date as its run date.
-- uses: default_run
SELECT * REPLACE (export_date AS calc_date) FROM default_run
