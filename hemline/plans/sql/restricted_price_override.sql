-- uses: priced_stock
SELECT
    cohort,
    sku,
    pb_row1,
    if(im_stays, new_pb_im, round(pb_row1 * 0.2)) AS new_pb_im,
    if(ce_stays, new_pb_ce, round(pb_row1 * 0.2 + 15)) AS new_pb_ce,
    if(xsln1_stays, new_pb_xsln1, round(pb_row1 * 0.2)) AS new_pb_xsln1,
    if(im_stays, 0, 1) + if(ce_stays, 0, 1) + if(xsln1_stays, 0, 1) AS n_replaced
FROM (
    SELECT
        *,
        1 - new_pb_im / nullif(pb_row1, 0) < 0.2 AS im_stays,
        1 - new_pb_ce / nullif(pb_row1, 0) < 0.2 AS ce_stays,
        1 - new_pb_xsln1 / nullif(pb_row1, 0) < 0.2 AS xsln1_stays
    FROM priced_stock
    WHERE in_promo = 'N' AND season_group = '4. Restricted Categories'
)
