-- uses: market_quotes
SELECT reseller_book AS book, sku, ab_price AS amount, max(ab_new) AS new_amount
FROM market_quotes
WHERE sku IS NOT NULL
GROUP BY reseller_book, sku, ab_price
HAVING new_amount > 0 AND isfinite(new_amount) AND new_amount IS DISTINCT FROM ab_price
