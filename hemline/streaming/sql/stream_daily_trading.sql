-- uses: move_units, sku_brands
SELECT
    moved_on AS trade_date,
    brand,
    channel,
    sum(units_out)::BIGINT AS sold,
    sum(units_back)::BIGINT AS returned,
    coalesce(sum(qty * unit_price) FILTER (kind = 'sale'), 0) AS revenue,
    coalesce(sum(qty * unit_price) FILTER (kind = 'return'), 0) AS refunds
FROM move_units LEFT JOIN sku_brands USING (sku)
WHERE kind <> 'receipt'
GROUP BY moved_on, brand, channel
