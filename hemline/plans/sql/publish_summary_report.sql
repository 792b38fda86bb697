-- uses: price_catalog, priced_stock, price_resellers
SELECT
    DATE '2026-02-03' AS calc_date, dataset, sku, season,
    round(COLUMNS(* EXCLUDE (dataset, sku, season)) * 100) / 100
FROM (
    SELECT
        dataset, sku, season, eur_cost_price, stock_on_hand, new_tm, new_pb_im, new_pb_ce,
        new_pb_xsln1, im_change, row1_ab_new
    FROM (
        SELECT 'all' AS dataset, * FROM price_catalog
        UNION ALL BY NAME SELECT cohort AS dataset, * FROM priced_stock WHERE in_promo = 'N'
        UNION ALL BY NAME SELECT 'resellers' AS dataset, * FROM price_resellers
    )
)
