-- uses: counted_moves, archived_prices
SELECT
    cut.*,
    sum(if(moved_on < calc_date, qty, 0))::BIGINT AS units_before,
    sum(if(moved_on >= calc_date, qty, 0))::BIGINT AS units_after,
    coalesce(sum(qty * unit_price) FILTER (moved_on < calc_date), 0) AS revenue_before,
    coalesce(sum(qty * unit_price) FILTER (moved_on >= calc_date), 0) AS revenue_after
FROM (
    SELECT
        later.sku, later.calc_date, earlier.pb_im_arc AS old_price, later.pb_im_arc AS new_price,
        1 - new_price / old_price AS depth
    FROM archived_prices later
    JOIN archived_prices earlier
        ON earlier.sku = later.sku AND earlier.calc_date = later.calc_date - 7
    WHERE new_price > 0 AND new_price < old_price
) cut
LEFT JOIN (FROM counted_moves WHERE kind = 'sale' AND channel = 'IM') sale
    ON sale.sku = cut.sku AND moved_on >= calc_date - 7 AND moved_on < calc_date + 7
GROUP BY ALL
