-- uses: market_quotes
SELECT
    sku,
    count(*) AS n_markets,
    first(market ORDER BY euros, market) AS cheapest_market,
    min(euros) AS min_eur,
    first(market ORDER BY euros DESC, market) AS dearest_market,
    max(euros) AS max_eur,
    max_eur / min_eur AS spread
FROM (
    SELECT sku, market, max(ab_new) / fx AS euros
    FROM market_quotes
    WHERE sku IS NOT NULL AND ab_new > 0
    GROUP BY sku, market, fx
)
GROUP BY sku
HAVING count(*) > 1
