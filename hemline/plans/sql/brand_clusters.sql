-- uses: scoped_stock
SELECT
    feed,
    sku,
    brand,
    CASE
        WHEN lower(brand)
            IN ('quenlow', 'maison orvalde', 'tessuvia', 'brakkö', 'élisorne', 'zevrani')
        THEN 'reduced'
        ELSE 'normal'
    END AS ff_brand_cluster
FROM scoped_stock
