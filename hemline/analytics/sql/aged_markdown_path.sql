-- uses: aged_stock
WITH RECURSIVE runs AS (
    SELECT
        cohort, sku, band, eur_cost_price, pb_row1, pb_im AS start_price, pb_im AS price,
        0 AS n_runs, false AS converged
    FROM aged_stock
    WHERE pb_im > 0 AND pb_row1 > 0 AND eur_cost_price > 0
    UNION ALL
    SELECT
        cohort, sku, band, eur_cost_price, pb_row1, start_price, next_price, n_runs + 1,
        next_price = price
    FROM (
        SELECT
            *,
            1 - eur_cost_price / price AS gm,
            coalesce(band[1], gm) AS target,
            if(target > gm + band[2], target, gm + band[2]) AS stepped,
            if(stepped < gm OR (cohort = 'old' AND gm < target), stepped, gm) AS moved,
            round(eur_cost_price / nullif(1 - if(price > 0, moved, target), 0)) AS whole,
            if(whole < pb_row1 / 1.22, whole, pb_row1 / 1.22) AS next_price
        FROM runs
        WHERE NOT converged AND n_runs < 52
    )
)
SELECT
    cohort, sku, start_price, price AS final_price, n_runs - converged::INT AS n_changes, converged,
    nullif(price / start_price - 1, 'NaN') AS total_change
FROM runs
WHERE converged OR n_runs = 52
