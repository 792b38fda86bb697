-- uses: sku_brands, markets, book_amounts
SELECT
    brand,
    market,
    count(*) AS n_skus,
    count(*) FILTER (for_resellers AND for_retail) AS n_both,
    count(*) FILTER (for_resellers AND NOT for_retail) AS n_reseller_only,
    count(*) FILTER (NOT for_resellers AND for_retail) AS n_retail_only,
    count(*) FILTER (NOT for_resellers AND NOT for_retail) AS n_neither
FROM (
    SELECT
        brand,
        market,
        EXISTS (FROM book_amounts WHERE sku = known.sku AND book = reseller_book AND amount > 0)
            AS for_resellers,
        EXISTS (FROM book_amounts WHERE sku = known.sku AND book = retail_book AND amount > 0)
            AS for_retail
    FROM sku_brands known, markets
)
GROUP BY brand, market
