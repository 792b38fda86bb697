-- uses: counted_moves, archived_prices
SELECT
    move_id,
    sale.sku,
    channel,
    unit_price,
    calc_date,
    CASE channel
        WHEN 'IM' THEN pb_im_arc WHEN 'CE' THEN pb_ce_arc WHEN 'XSLN1' THEN pb_xsln1_arc
    END AS listed_price,
    nullif(unit_price - listed_price, 'NaN') AS gap,
    CASE
        WHEN listed_price IS NULL THEN 'unlisted'
        WHEN listed_price = 0 THEN 'excluded'
        WHEN unit_price IS NULL THEN 'unknown'
        WHEN gap < -0.01 THEN 'below'
        WHEN gap > 0.01 THEN 'above'
        ELSE 'match'
    END AS status
FROM counted_moves sale
ASOF LEFT JOIN archived_prices listing ON sale.sku = listing.sku AND moved_on >= calc_date
WHERE kind = 'sale'
