-- uses: feed_rows
-- reads raw_rows from edited_rows
SELECT
    sku, brand, season, season_group, publishing_date, available_qty, eur_cost_price, net_whs_value,
    pb_row1, pb_im, pb_ce, pb_xsln1, pb_gb, private_high, private_medium, public_high,
    public_medium, online_com, online_im, subcat, subcat_merch, change_id
FROM feed_rows
