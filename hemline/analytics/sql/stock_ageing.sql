-- uses: move_units
SELECT
    move_id,
    sku,
    moved_on AS received_on,
    (DATE '2026-02-03' - moved_on)::INT AS age_days,
    least(qty, received_so_far - gone)::BIGINT AS units_left,
    units_left * unit_price AS value_left
FROM (
    SELECT
        *,
        sum(units_in) OVER (PARTITION BY sku ORDER BY moved_at, move_id) AS received_so_far,
        greatest(sum(units_out - units_back) OVER (PARTITION BY sku), 0) AS gone
    FROM move_units
    WHERE moved_on < DATE '2026-02-03'
)
WHERE kind = 'receipt' AND received_so_far > gone
