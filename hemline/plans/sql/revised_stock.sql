-- All cohorts with their new margins.
-- uses: in_season_stock, aged_stock, carried_stock
SELECT * FROM in_season_stock
UNION ALL BY NAME SELECT * FROM aged_stock
UNION ALL BY NAME SELECT * FROM carried_stock
