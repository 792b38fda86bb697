-- Within a period, run number and position among the SKU's runs at that price rise in step.
-- uses: archived_prices
WITH runs AS (
    SELECT calc_date, row_number() OVER (ORDER BY calc_date) AS run_no
    FROM (SELECT DISTINCT calc_date FROM price_archive)
),
periods AS (
    SELECT sku, pb_im_arc, min(calc_date) AS valid_from, max(run_no) AS last_no, count(*) AS n_runs
    FROM (
        SELECT *, run_no - row_number() OVER (PARTITION BY sku, pb_im_arc ORDER BY run_no) AS period
        FROM archived_prices JOIN runs USING (calc_date)
    )
    GROUP BY sku, pb_im_arc, period
)
SELECT
    sku, valid_from, calc_date AS valid_to, pb_im_arc, n_runs,
    lag(pb_im_arc) OVER (PARTITION BY sku ORDER BY valid_from) AS previous_price
FROM periods LEFT JOIN runs ON run_no = last_no + 1
