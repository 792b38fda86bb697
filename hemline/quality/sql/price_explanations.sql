-- uses: priced_stock
SELECT
    cohort, sku, pb_im, new_pb_im, tm_diff,
    CASE
        WHEN pb_row1 IS NULL THEN 'no_retail_price'
        WHEN eur_cost_price IS NULL THEN 'no_cost'
        WHEN base IS NULL OR round(base) >= pb_row1 / 1.22 THEN 'retail_cap'
        WHEN cohort IN ('new', 'current') THEN
            CASE
                WHEN not_raised IS NULL OR not_raised <= eos_tm THEN 'margin_floor'
                WHEN new_tm = actual_gm_im OR cut <= 0 THEN 'held'
                WHEN cut >= max_reduction THEN 'step_limit'
                ELSE 'pacing'
            END
        WHEN cohort = 'carryover' AND co_status = 'Existing CO' AND coverage < 20
            AND new_tm > actual_gm_im THEN 'fast_seller_rise'
        WHEN cohort = 'carryover' AND new_tm = -0.25 THEN 'margin_floor'
        WHEN new_tm = actual_gm_im THEN 'held'
        WHEN one_step > calculated_tm THEN 'step_limit'
        ELSE 'band'
    END AS decided_by
FROM priced_stock
WHERE in_promo = 'N' AND pb_im > 0
