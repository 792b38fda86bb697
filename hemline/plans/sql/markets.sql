-- The reseller markets.
SELECT
    market,
    if(market = 'hk', 'HKMO', upper(market)) AS price_column,
    '09' || upper(market) || '_AB' AS reseller_book,
    '09' || price_column AS retail_book,
    CASE market WHEN 'gb' THEN 0.86 WHEN 'us' THEN 1.08 WHEN 'jp' THEN 165 ELSE 1 END::DOUBLE AS fx
FROM unnest(['row1', 'row', 'au', 'kr', 'cn', 'gb', 'us', 'jp', 'hk']) AS names(market)
