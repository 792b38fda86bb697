-- uses: counted_moves, feed_rows
SELECT
    move_id, sku, channel, moved_at, qty, unit_price, eur_cost_price,
    (eur_cost_price - unit_price) * qty AS loss
FROM counted_moves
JOIN (SELECT sku, max(eur_cost_price) AS eur_cost_price FROM feed_rows GROUP BY sku) USING (sku)
ANTI JOIN promos USING (sku)
WHERE kind = 'sale' AND unit_price < eur_cost_price
