-- The stored pricebook must give the prices that the raw books give.
-- uses: price_resellers
FROM price_resellers
