-- uses: scoped_stock
SELECT
    cohort, sku, brand, season, season_group, published_on AS publishing_date, available_qty,
    eur_cost_price, net_movement AS net_whs_value, pb_row1, pb_im, stock_on_hand, actual_st,
    actual_gm_im
FROM scoped_stock
