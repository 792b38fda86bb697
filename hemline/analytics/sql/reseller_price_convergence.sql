-- uses: market_quotes
WITH RECURSIVE runs AS (
    SELECT
        sku, market, cost, wanted, max_reduction, retail_price, ab_price AS start_price,
        ab_price AS price, 0 AS n_runs, false AS converged
    FROM market_quotes
    WHERE ab_price > 0 AND ab_new IS NOT NULL
    UNION ALL
    SELECT
        sku, market, cost, wanted, max_reduction, retail_price, start_price, next_price, n_runs + 1,
        next_price IS NOT DISTINCT FROM price
    FROM (
        SELECT
            *,
            cost / nullif(1 - ((1 - cost / nullif(price, 0)) - max_reduction), 0) AS lowest,
            CASE
                WHEN price IS NULL OR price <= 0 THEN round(wanted)
                WHEN lowest IS NOT NULL
                    THEN round(least(retail_price * 0.85, greatest(wanted, lowest)))
            END AS next_price
        FROM runs
        WHERE NOT converged AND n_runs < 52
    )
)
SELECT
    sku, market, start_price, price AS final_price, n_runs - converged::INT AS n_changes, converged
FROM runs
WHERE converged OR n_runs = 52
