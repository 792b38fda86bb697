-- The whole edited feed priced afresh, which the stored prices must equal.
-- uses: priced_stock
-- reads raw_rows from edited_rows
SELECT
    cohort, sku, in_promo, new_tm, new_pb_im, new_pb_ce, new_pb_xsln1,
    change_id IS NOT NULL AS repriced
FROM priced_stock
