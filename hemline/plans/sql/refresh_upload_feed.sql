-- uses: publish_upload_feed
-- apart: edited_upload
SELECT dataset, sku, price_list, old_price, new_price
FROM (
    SELECT dataset, sku, price_list, max(price) AS old_price FROM publish_upload_feed GROUP BY ALL
)
FULL JOIN (SELECT dataset, sku, price_list, max(price) AS new_price FROM edited_upload GROUP BY ALL)
    USING (dataset, sku, price_list)
WHERE sku IS NOT NULL AND old_price IS DISTINCT FROM new_price
