-- uses: priced_stock
-- reads run_rows from rollover_run
SELECT cohort, sku, season, in_promo, new_tm, new_pb_im, new_pb_ce, new_pb_xsln1, im_change
FROM priced_stock
