-- uses: priced_stock
-- reads raw_rows from edited_rows
SELECT sku, change_id, changed_at, cohort, in_promo, new_tm, new_pb_im, new_pb_ce, new_pb_xsln1
FROM priced_stock
WHERE change_id IS NOT NULL
