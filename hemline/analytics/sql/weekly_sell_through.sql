-- uses: move_units, sku_brands
WITH branded AS (
    FROM move_units LEFT JOIN sku_brands USING (sku)
),
weeks AS (
    SELECT brand, unnest(generate_series(first_week, last_week, INTERVAL 7 DAY))::DATE AS week_start
    FROM (
        SELECT brand, min(week_start) AS first_week, max(max(week_start)) OVER () AS last_week
        FROM branded
        GROUP BY brand
    )
),
weekly AS (
    SELECT
        weeks.*,
        coalesce(sum(units_in), 0)::BIGINT AS received,
        coalesce(sum(units_out), 0)::BIGINT AS sold,
        coalesce(sum(units_back), 0)::BIGINT AS returned
    FROM weeks
    LEFT JOIN branded
        ON weeks.brand IS NOT DISTINCT FROM branded.brand AND weeks.week_start = branded.week_start
    GROUP BY ALL
)
SELECT
    *,
    (sum(received) OVER so_far)::BIGINT AS cum_received,
    (sum(sold - returned) OVER so_far)::BIGINT AS cum_net_sold,
    cum_net_sold / nullif(cum_received, 0) AS sell_through
FROM weekly
WINDOW so_far AS (PARTITION BY brand ORDER BY week_start)
