-- Each arrival meets every sale whose range of unit numbers overlaps its own.
-- uses: counted_moves
WITH lots AS (
    SELECT
        sku,
        kind = 'sale' AS is_sale,
        moved_at,
        sum(qty) OVER (PARTITION BY sku, kind = 'sale' ORDER BY moved_at, move_id) AS last_unit,
        last_unit - qty AS units_ahead
    FROM counted_moves
    WHERE moved_on < DATE '2026-02-03'
),
exits AS (
    SELECT sku, moved_at, units_ahead, last_unit, true AS sold FROM lots WHERE is_sale
    UNION ALL
    SELECT
        sku, TIMESTAMPTZ '2026-02-03 00:00:00+00', max(if(is_sale, last_unit, 0)), max(last_unit),
        false
    FROM lots
    GROUP BY sku
),
overlaps_by_age AS (
    SELECT
        sku,
        sold,
        greatest(epoch_us(exits.moved_at) - epoch_us(lots.moved_at), 0) // 604800000000 AS age,
        least(lots.last_unit, exits.last_unit) - greatest(lots.units_ahead, exits.units_ahead) AS n
    FROM lots JOIN exits USING (sku)
    WHERE NOT is_sale AND n > 0
),
counts AS (
    SELECT
        subcat,
        age::INT AS age_weeks,
        (sum(sum(n)) OVER (PARTITION BY subcat ORDER BY age DESC))::BIGINT AS n_at_risk,
        sum(if(sold, n, 0))::BIGINT AS n_sold,
        sum(if(sold, 0, n))::BIGINT AS n_unsold
    FROM overlaps_by_age
    LEFT JOIN (SELECT sku, max(lower(subcat)) AS subcat FROM products GROUP BY sku) USING (sku)
    GROUP BY subcat, age
)
SELECT
    *,
    1 - product(1 - n_sold / n_at_risk) OVER (PARTITION BY subcat ORDER BY age_weeks) AS sold_share
FROM counts
