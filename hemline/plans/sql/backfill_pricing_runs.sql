-- uses: priced_stock
-- reads raw_rows from exported_rows
-- reads run_rows from backfill_run
SELECT
    file_id, line_no, calc_date, cohort, sku, in_promo, new_tm, new_pb_im, new_pb_ce, new_pb_xsln1
FROM priced_stock
