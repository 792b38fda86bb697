-- uses: scoped_stock
SELECT
    sku,
    stock_on_hand,
    rank() OVER (ORDER BY stock_on_hand DESC) AS value_rank,
    coalesce(sum(stock_on_hand) OVER greater, 0) / sum(stock_on_hand) OVER () AS share_before,
    CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END
        AS abc_class
FROM scoped_stock
WHERE available_qty > 0 AND eur_cost_price > 0
WINDOW greater AS (ORDER BY stock_on_hand DESC GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
