-- The default run with each IM price held down to the previous run's.
-- uses: default_run, previous_prices
SELECT * REPLACE (if(ratcheted, ceiling, pb_im) AS pb_im), pb_im AS feed_pb_im
FROM (
    SELECT
        run.*,
        pb_im_arc,
        coalesce(pb_im_arc, 100000) AS ceiling,
        coalesce(pb_im > ceiling, false) AS ratcheted
    FROM default_run run LEFT JOIN previous_prices USING (sku)
)
