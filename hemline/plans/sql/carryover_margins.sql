-- uses: carried_stock
SELECT
    sku, co_status, available_qty, coverage, actual_gm_im, calculated_tm, max_reduction, new_tm,
    tm_diff
FROM carried_stock
