-- The rows of both feeds.
SELECT 'products' AS feed, * FROM products
UNION ALL BY NAME
SELECT 'carryover' AS feed, * FROM carryover
