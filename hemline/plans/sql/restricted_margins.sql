-- uses: revised_stock
-- reads run_rows from restricted_run
SELECT
    cohort,
    sku,
    pb_row1 * 0.8 AS min_price,
    nullif(1 - eur_cost_price / min_price, 'NaN') AS min_tm,
    if(min_price = 0, usual_tm, min_tm) AS new_tm,
    nullif(new_tm - actual_gm_im, 'NaN') AS tm_diff
FROM (SELECT * RENAME (new_tm AS usual_tm) FROM revised_stock)
