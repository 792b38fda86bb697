-- uses: move_units
SELECT
    sku,
    sum(units_in)::BIGINT AS received,
    sum(units_out)::BIGINT AS sold,
    sum(units_back)::BIGINT AS returned,
    received + returned - sold AS on_hand,
    (sold - returned) / nullif(received, 0) AS sell_through,
    max(moved_at) FILTER (kind = 'sale') AS last_sale_at
FROM move_units
GROUP BY sku
