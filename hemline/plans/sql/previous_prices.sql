-- The prices of the latest run before the run date.
-- uses: archived_prices
SELECT * EXCLUDE (calc_date)
FROM archived_prices
WHERE calc_date = (SELECT max(calc_date) FROM price_archive WHERE calc_date < DATE '2026-02-03')
