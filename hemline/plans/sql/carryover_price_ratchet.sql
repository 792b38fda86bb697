-- uses: carried_stock
-- reads run_rows from ratcheted_run
SELECT
    sku, feed_pb_im AS pb_im, pb_im_arc, pb_im AS used_pb_im, ratcheted, actual_gm_im, new_tm,
    tm_diff
FROM carried_stock
