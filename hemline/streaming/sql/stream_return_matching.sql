-- uses: counted_moves
SELECT
    back.move_id AS return_id, back.sale_id, back.sku, sale.channel, sale.moved_at AS sold_at,
    back.moved_at AS returned_at, back.qty, back.qty * sale.unit_price AS refund
FROM counted_moves back
JOIN counted_moves sale ON sale.move_id = back.sale_id AND sale.sku = back.sku
WHERE back.kind = 'return'
    AND sale.kind = 'sale'
    AND back.moved_at BETWEEN sale.moved_at AND sale.moved_at + INTERVAL 720 HOUR
