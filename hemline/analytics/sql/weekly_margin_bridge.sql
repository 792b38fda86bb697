-- uses: counted_moves, feed_rows, sku_brands
WITH weekly AS (
    SELECT sku, week_start, sum(qty) AS q, sum(qty * (unit_price - cost)) AS m
    FROM counted_moves
    JOIN (SELECT sku, max(eur_cost_price) AS cost FROM feed_rows GROUP BY sku) USING (sku)
    WHERE kind = 'sale' AND unit_price IS NOT NULL AND cost IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT *, q0 IS NOT NULL AND q1 IS NOT NULL AS continuing
    FROM (SELECT sku, week_start, q AS q1, m AS m1 FROM weekly)
    FULL JOIN (SELECT sku, week_start + 7 AS week_start, q AS q0, m AS m0 FROM weekly)
        USING (sku, week_start)
),
brands AS (
    SELECT
        brand,
        week_start,
        sum(q1) FILTER (continuing) / sum(q0) FILTER (continuing) AS growth,
        coalesce(sum(m0), 0) AS previous_margin,
        coalesce(sum(m1), 0) AS margin,
        coalesce(sum(m1 - q1 * m0 / q0), 0) AS price_effect,
        coalesce((growth - 1) * sum(m0) FILTER (continuing), 0) AS volume_effect,
        coalesce(sum(q1 * m0 / q0) - growth * sum(m0) FILTER (continuing), 0) AS mix_effect,
        coalesce(sum(m1) FILTER (q0 IS NULL), 0) AS started_effect,
        coalesce(sum(-m0) FILTER (q1 IS NULL), 0) AS stopped_effect
    FROM pairs LEFT JOIN sku_brands USING (sku)
    GROUP BY brand, week_start
)
SELECT * EXCLUDE (growth)
FROM brands
WHERE week_start > (SELECT min(week_start) FROM weekly)
    AND week_start <= (SELECT max(week_start) FROM weekly)
