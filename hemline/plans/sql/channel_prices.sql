-- uses: priced_stock
SELECT
    cohort, sku, in_promo, promo_exc, max_disc_b2b, eur_cost_price, pb_row1, pb_im, new_tm,
    new_pb_im, new_pb_ce, new_pb_xsln1, im_change
FROM priced_stock
