-- uses: counted_moves
SELECT
    week_start,
    kind,
    sum(qty)::BIGINT AS units,
    sum(if(late, qty, 0))::BIGINT AS late_units,
    late_units / units AS late_share,
    count(DISTINCT sku) AS n_skus,
    count(DISTINCT sku) FILTER (late) AS n_skus_late
FROM (SELECT *, booked_at AT TIME ZONE 'UTC' >= week_start + 7 AS late FROM counted_moves)
GROUP BY week_start, kind
