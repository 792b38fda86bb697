-- Carry-over stock with its new margin. A rule is [margin, step].
-- uses: covered_stock
SELECT
    *,
    rule[1] AS calculated_tm,
    rule[2] * (step_percent / 100) AS max_reduction,
    actual_gm_im + max_reduction AS one_step,
    if(calculated_tm < one_step, one_step, calculated_tm) AS stepped,
    if(stepped > -0.25, stepped, -0.25) AS floored,
    co_status = 'Existing CO' AND coverage < 20 AS may_rise,
    if(floored <= actual_gm_im OR may_rise, floored, actual_gm_im) AS new_tm,
    nullif(new_tm - actual_gm_im, 'NaN') AS tm_diff
FROM (
    SELECT
        *,
        co_status IN ('Existing CO', 'New CO') AS continuing,
        available_qty > 2 AS stocked,
        CASE
            WHEN continuing AND stocked AND coverage > 56 THEN [0.05, -0.10]
            WHEN continuing AND stocked AND coverage > 36 THEN [0.15, -0.10]
            WHEN continuing AND coverage < 20 THEN [actual_gm_im + 0.05, 0.05]
            WHEN co_status = 'LS Existing CO' AND stocked AND coverage > 56 THEN [0, -0.10]
            WHEN co_status = 'LS Existing CO' AND stocked AND coverage > 36 THEN [0.05, -0.10]
            WHEN co_status = 'LS New CO' AND coverage > 56 THEN [-0.05, -0.10]
            WHEN co_status = 'LS New CO' AND coverage > 36 THEN [0, -0.10]
            WHEN co_status = 'Discontinued CO' AND coverage > 56 THEN [-0.20, -0.15]
            WHEN co_status = 'Discontinued CO' AND coverage > 36 THEN [-0.15, -0.15]
            ELSE [actual_gm_im, 0]
        END AS rule
    FROM covered_stock
)
