-- uses: market_quotes
SELECT
    sku, season, season_group, eur_cost_price, new_tm, max_reduction, target_cm,
    COLUMNS('_ab_new$'), hk_ab_new AS lnbx_new, COLUMNS('_ab_diff$'), COLUMNS('_ab_disc$')
FROM (
    PIVOT market_quotes
    ON market IN ('row1', 'row', 'au', 'kr', 'cn', 'gb', 'us', 'jp', 'hk')
    USING max(ab_new) AS ab_new, max(ab_diff) AS ab_diff, max(ab_disc) AS ab_disc
    GROUP BY candidate, sku, season, season_group, eur_cost_price, new_tm, max_reduction, target_cm
)
