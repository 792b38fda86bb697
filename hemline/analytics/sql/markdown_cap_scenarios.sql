-- uses: priced_stock
-- reads run_rows from step_scenario_run
SELECT
    step_percent,
    cohort,
    count(*) AS n_rows,
    count(*) FILTER (new_pb_im < pb_im) AS n_cut,
    count(*) FILTER (new_pb_im < eur_cost_price) AS n_below_cost,
    sum(available_qty * pb_im) AS value_before,
    sum(available_qty * new_pb_im) AS value_after
FROM priced_stock
WHERE in_promo = 'N' AND pb_im > 0 AND available_qty > 0 AND new_pb_im IS NOT NULL
GROUP BY step_percent, cohort
