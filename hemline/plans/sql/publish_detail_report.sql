-- uses: revised_stock, protections
SELECT
    calc_date, cohort, sku, adjusted_date,
    round(COLUMNS(* EXCLUDE (calc_date, cohort, sku, adjusted_date)) * 100) / 100
FROM (
    SELECT
        calc_date, cohort, sku, adjusted_date, stock_on_hand, actual_st, actual_gm_im,
        weeks_behind_st,
        if(cohort IN ('new', 'current'), if(protected, 0.30, 0.25), NULL)::DOUBLE AS ideal_tm,
        tm_reduction, coverage, calculated_tm, max_reduction, new_tm, tm_diff
    FROM revised_stock LEFT JOIN protections ON lower(brand) || lower(subcat_merch) = brand_subcat
)
