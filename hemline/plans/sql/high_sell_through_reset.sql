-- uses: aged_stock
SELECT
    cohort, sku, actual_st, calculated_tm, new_tm AS usual_tm,
    if(pb_im > 0, if(moved >= calculated_tm OR actual_st < 0.95, moved, 0), calculated_tm) AS new_tm
FROM aged_stock
