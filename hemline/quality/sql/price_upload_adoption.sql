-- uses: archived_prices, previous_prices, feed_rows
WITH published AS (
    UNPIVOT previous_prices ON pb_im_arc AS 'IM', pb_ce_arc AS 'CE', pb_xsln1_arc AS 'XSLN1'
    INTO NAME channel VALUE published_price
),
history AS (
    UNPIVOT archived_prices ON pb_im_arc AS 'IM', pb_ce_arc AS 'CE', pb_xsln1_arc AS 'XSLN1'
    INTO NAME channel VALUE price
),
offers AS (
    UNPIVOT feed_rows ON pb_im AS 'IM', pb_ce AS 'CE', pb_xsln1 AS 'XSLN1'
    INTO NAME channel VALUE price
),
compared AS (
    SELECT sku, channel, published_price, max(price) AS live_price
    FROM published LEFT JOIN offers USING (sku, channel)
    GROUP BY ALL
),
matches AS (
    SELECT sku, channel, max(calc_date) AS matched_run
    FROM compared JOIN history USING (sku, channel)
    WHERE calc_date < DATE '2026-02-03' AND abs(price - live_price) <= 0.005e0
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN live_price IS NULL THEN 'unknown'
        WHEN abs(published_price - live_price) <= 0.005e0 THEN 'applied'
        WHEN published_price = 0 THEN 'not_withdrawn'
        WHEN matched_run IS NOT NULL THEN 'stale'
        ELSE 'overridden'
    END AS status
FROM compared LEFT JOIN matches USING (sku, channel)
