-- The priceable rows with their cohort, measures and exclusion key.
-- uses: run_rows
SELECT
    *,
    CASE
        WHEN feed = 'carryover' THEN 'carryover'
        WHEN season = new_season THEN 'new'
        WHEN season = current_season THEN 'current'
        WHEN season = previous_season THEN 'last'
        ELSE 'old'
    END AS cohort,
    coalesce(net_whs_value, 0) AS net_movement,
    nullif(available_qty * eur_cost_price, 'NaN') AS stock_on_hand,
    nullif(-net_movement / (stock_on_hand - net_movement), 'NaN') AS actual_st,
    nullif(1 - eur_cost_price / pb_im, 'NaN') AS actual_gm_im,
    CASE
        WHEN new_season IN (season, last_season) THEN '1'
        WHEN current_season IN (season, last_season) THEN '2'
        WHEN previous_season IN (season, last_season) THEN '3'
        ELSE '4'
    END AS exc_tier_season,
    exc_tier_season || lower(brand) AS key
FROM run_rows
WHERE calc_date - published_on > 14
    AND brand IS DISTINCT FROM 'Norvask Outlet'
    AND (admit_restricted OR season_group IS DISTINCT FROM '4. Restricted')
    AND (feed = 'carryover' OR season IS NULL OR season NOT IN (future_season, 'CO'))
