-- uses: counted_moves
WITH balances AS (
    SELECT DISTINCT
        sku,
        moved_at,
        sum(if(kind = 'sale', -qty, qty)) OVER (PARTITION BY sku ORDER BY moved_at) AS balance
    FROM counted_moves
    WHERE moved_on < DATE '2026-02-03'
),
restocked AS (
    SELECT *, min(moved_at) FILTER (balance > 0) OVER (PARTITION BY sku ORDER BY moved_at DESC) AS out_to
    FROM balances
)
SELECT
    sku,
    min(moved_at) AS out_from,
    out_to,
    (epoch_us(coalesce(out_to, TIMESTAMPTZ '2026-02-03 00:00:00+00')) - epoch_us(out_from)) / 86400e6
        AS days_out,
    min(balance)::BIGINT AS lowest_balance
FROM restocked
WHERE balance <= 0
GROUP BY sku, out_to
