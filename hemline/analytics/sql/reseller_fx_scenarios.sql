-- uses: market_quotes, markets, fx_percents
-- reads fx_percents from fx_scenario_percents
SELECT
    market,
    fx_percent,
    count(ab_new) AS n_priced,
    count(ab_new) FILTER (ab_price > 0 AND ab_new < ab_price) AS n_cut,
    count(ab_new) FILTER (ab_price > 0 AND ab_new > ab_price) AS n_raised,
    count(ab_new) FILTER (ab_price > 0 AND retail_price * 0.85 < greatest(wanted, lowest))
        AS n_capped,
    avg(ab_new) AS mean_price
FROM (SELECT market, fx_percent FROM markets, fx_percents WHERE fx <> 1)
LEFT JOIN market_quotes USING (market, fx_percent)
GROUP BY market, fx_percent
