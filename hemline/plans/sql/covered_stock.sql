-- Carry-over stock with its weeks of cover.
-- uses: scoped_stock
SELECT
    *,
    coalesce(received_lm, 0) AS received,
    coalesce(sold_lm, 0) AS sold,
    available_qty - received - coalesce(returned_lm, 0) + sold AS stock_qty_lm,
    (stock_qty_lm * 30 + received * (calc_date - received_on))::DOUBLE AS unit_days,
    nullif(unit_days / (stock_qty_lm + received), 'NaN') AS availability,
    nullif(sold / availability, 'NaN') AS sales_velocity,
    nullif(available_qty / sales_velocity / 7, 'NaN') AS coverage
FROM scoped_stock
WHERE cohort = 'carryover'
