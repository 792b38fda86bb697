-- uses: price_catalog, previous_prices
SELECT
    sku,
    CASE
        WHEN earlier.sku IS NULL THEN 'add'
        WHEN latest.sku IS NULL THEN 'withdraw'
        WHEN list_bool_or([
            (pair[1] IS NULL) <> (pair[2] IS NULL) OR nullif(abs(pair[1] - pair[2]), 'NaN') > 0.005
            FOR pair
            IN [[pb_im_arc, new_pb_im], [pb_ce_arc, new_pb_ce], [pb_xsln1_arc, new_pb_xsln1]]
        ]) THEN 'update'
    END AS action,
    pb_im_arc, pb_ce_arc, pb_xsln1_arc, new_pb_im, new_pb_ce, new_pb_xsln1
FROM previous_prices earlier
FULL JOIN (
    SELECT sku, max(COLUMNS('^new_pb_'))
    FROM price_catalog
    WHERE sku IS NOT NULL AND new_pb_im IS DISTINCT FROM 0
    GROUP BY sku
) latest USING (sku)
WHERE action IS NOT NULL
