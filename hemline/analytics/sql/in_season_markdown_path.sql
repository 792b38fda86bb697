-- uses: in_season_stock
WITH RECURSIVE runs AS (
    SELECT
        stock AS article, DATE '2026-01-27' AS calc_date, pb_im, weeks_behind_st, new_tm,
        pb_im AS new_pb_im
    FROM in_season_stock stock
    WHERE pb_im > 0 AND pb_row1 > 0 AND eur_cost_price > 0
    UNION ALL
    SELECT
        article, run_date, new_pb_im, behind, margin,
        if(whole < article.pb_row1 / 1.22, whole, article.pb_row1 / 1.22)
    FROM (
        SELECT
            *,
            if(gm >= lowered, lowered, gm) AS not_raised,
            if(not_raised >= article.eos_tm, not_raised, article.eos_tm) AS margin,
            round(article.eur_cost_price / nullif(1 - margin, 0)) AS whole
        FROM (
            SELECT
                *,
                calc_date + 7 AS run_date,
                article.goal_perc_st_weekly AS goal,
                article.actual_st AS sold,
                nullif(goal * round((run_date - article.adjusted_date) / 7), 'NaN') AS target,
                if(sold > target, 0, nullif((target - sold) / goal, 'NaN')) AS behind,
                1 - article.eur_cost_price / new_pb_im AS gm,
                (gm - article.eos_tm) / ((DATE '2026-04-01' - run_date) / 7) AS allowance,
                nullif(behind * allowance, 'NaN') AS cut,
                if(article.max_reduction < cut, article.max_reduction, cut) AS reduction,
                nullif(round_even((gm - reduction) * 1000, 0) / 1000, 'NaN') AS lowered
            FROM runs
            WHERE calc_date < DATE '2026-03-31'
        )
    )
)
SELECT article.cohort, article.sku, calc_date, pb_im, weeks_behind_st, new_tm, new_pb_im
FROM runs
WHERE calc_date >= DATE '2026-02-03'
