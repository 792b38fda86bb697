-- uses: exported_rows
WITH snapshots AS (
    SELECT export_date AS snapshot_date, * FROM exported_rows WHERE export_date < DATE '2026-02-03'
    UNION ALL BY NAME
    SELECT DATE '2026-02-03' AS snapshot_date, * FROM products
),
cells AS (
    SELECT snapshot_date, column_name, nullif(value, 'NaN') AS value
    FROM (SELECT * REPLACE (available_qty::DOUBLE AS available_qty) FROM snapshots)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        available_qty, eur_cost_price, net_whs_value, pb_row1, pb_im, pb_ce, pb_xsln1, pb_gb
    ))
),
profiles AS (
    SELECT
        snapshot_date,
        column_name,
        count(*) AS n_rows,
        count_if(value IS NULL) / count(*) AS missing_share,
        quantile_disc(value, 0.5) / 2 - quantile_disc(-value, 0.5) / 2 AS median_value,
        lag(snapshot_date) OVER in_time AS previous_date,
        lag(missing_share) OVER in_time AS previous_missing_share
    FROM cells
    GROUP BY snapshot_date, column_name
    WINDOW in_time AS (PARTITION BY column_name ORDER BY snapshot_date)
),
gaps AS (
    SELECT
        profiles.snapshot_date,
        profiles.column_name,
        (cells.snapshot_date = profiles.snapshot_date)::INT AS is_now,
        sum(is_now) OVER (pair ORDER BY value) / nullif(sum(is_now) OVER pair, 0)
            - sum(1 - is_now) OVER (pair ORDER BY value) / nullif(sum(1 - is_now) OVER pair, 0) AS gap
    FROM profiles JOIN cells
        ON cells.column_name = profiles.column_name
        AND cells.snapshot_date IN (profiles.snapshot_date, previous_date)
    WHERE value IS NOT NULL
    WINDOW pair AS (PARTITION BY profiles.snapshot_date, profiles.column_name)
)
SELECT *
FROM profiles
LEFT JOIN (SELECT snapshot_date, column_name, max(abs(gap)) AS drift FROM gaps GROUP BY ALL)
    USING (snapshot_date, column_name)
