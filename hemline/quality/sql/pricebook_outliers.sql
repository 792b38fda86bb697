-- uses: markets, book_amounts
SELECT *, nullif(eur_amount / median_eur, 'NaN') AS ratio
FROM (
    SELECT
        sku, book, amount, amount / fx AS eur_amount, median(amount / fx) OVER peers AS median_eur
    FROM book_amounts JOIN markets ON book IN (reseller_book, retail_book)
    WHERE amount > 0
    WINDOW peers AS (PARTITION BY sku, book = reseller_book)
    QUALIFY count(*) OVER peers >= 3
)
WHERE ratio > 4 OR ratio < 0.25
