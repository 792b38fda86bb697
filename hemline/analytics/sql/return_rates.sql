-- uses: counted_moves, stream_return_matching, feed_rows
SELECT
    channel,
    CASE
        WHEN off IS NULL THEN 'unknown'
        WHEN off < 0.1 THEN 'under 10%'
        WHEN off < 0.3 THEN '10% to 30%'
        WHEN off < 0.5 THEN '30% to 50%'
        ELSE '50% or more'
    END AS discount,
    sum(qty)::BIGINT AS sold,
    coalesce(sum(units_back), 0)::BIGINT AS returned,
    coalesce(sum(qty * unit_price), 0) AS revenue,
    coalesce(sum(refunded), 0) AS refunds,
    returned / sold AS return_rate
FROM (
    SELECT *, nullif(1 - unit_price / (retail / 1.22), 'NaN') AS off
    FROM counted_moves
    LEFT JOIN (
        SELECT sku, max(pb_row1) AS retail FROM feed_rows WHERE pb_row1 > 0 GROUP BY sku
    ) USING (sku)
    LEFT JOIN (
        SELECT sale_id AS move_id, sum(qty) AS units_back, sum(refund) AS refunded
        FROM stream_return_matching
        GROUP BY sale_id
    ) USING (move_id)
    WHERE kind = 'sale' AND moved_on < DATE '2026-01-04'
)
GROUP BY channel, discount
