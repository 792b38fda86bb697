-- uses: covered_stock
SELECT sku, co_status, available_qty, stock_qty_lm, availability, sales_velocity, coverage
FROM covered_stock
