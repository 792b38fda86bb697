-- uses: move_units
SELECT
    sku,
    calc_date,
    sum(units_in + units_back - units_out)::BIGINT AS on_hand,
    sum(if(moved_on >= calc_date - 30, units_out, 0))::BIGINT AS sold_30d,
    on_hand / (nullif(sold_30d, 0) / 30) / 7 AS cover_weeks,
    on_hand > 0 AND sold_30d = 0 AS unsold
FROM move_units
JOIN (SELECT DATE '2025-12-16' + 7 * range::INT AS calc_date FROM range(8)) ON moved_on < calc_date
GROUP BY sku, calc_date
