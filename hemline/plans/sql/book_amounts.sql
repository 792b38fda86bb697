-- The greatest amount per SKU in each of the markets' books.
-- uses: markets
SELECT book, sku, max(if(isnan(amount), NULL, amount)) AS amount, count(*) AS n_rows
FROM pricebooks
WHERE sku IS NOT NULL AND book IN (SELECT unnest([reseller_book, retail_book]) FROM markets)
GROUP BY book, sku
