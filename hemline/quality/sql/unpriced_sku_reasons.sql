-- uses: feed_rows
SELECT
    feed,
    sku,
    brand,
    CASE
        WHEN feed = 'products' AND season = 'AW26' THEN 'future_season'
        WHEN season_group = '4. Restricted' THEN 'restricted'
        WHEN brand = 'Norvask Outlet' THEN 'excluded_brand'
        WHEN published_on IS NULL THEN 'no_date'
        WHEN published_on >= DATE '2026-01-20' THEN 'too_new'
        WHEN feed = 'products' AND season = 'CO' THEN 'carryover_season'
        WHEN sku IN (SELECT sku FROM promos) THEN 'in_promo'
        WHEN pb_im IS NULL OR pb_im <= 0 THEN 'no_current_price'
        WHEN feed = 'products'
            AND (season IS NULL OR season NOT IN ('SS26', 'AW25'))
            AND eur_cost_price IS NULL
            THEN 'no_margin'
        ELSE 'priced'
    END AS outcome,
    nullif(available_qty * eur_cost_price, 'NaN') AS stock_on_hand
FROM feed_rows
