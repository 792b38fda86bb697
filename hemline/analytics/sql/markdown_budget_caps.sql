-- The cap lies below the shallowest cut at which, taken as the cap, spend reaches the budget.
-- uses: price_catalog
WITH cuts AS (
    SELECT brand, 1 - new_pb_im / pb_im AS cut, count(*) AS n, sum(available_qty * pb_im) AS weight
    FROM price_catalog
    WHERE im_exc = 'n' AND available_qty > 0 AND new_pb_im > 0 AND new_pb_im < pb_im
    GROUP BY brand, cut
),
levels AS (
    SELECT
        *,
        0.5 * sum(weight * cut) OVER (PARTITION BY brand) AS allowed,
        sum(weight * cut) OVER (PARTITION BY brand ORDER BY cut) - weight * cut AS uncapped_spend,
        sum(weight) OVER (PARTITION BY brand ORDER BY cut DESC) AS capped_weight
    FROM cuts
)
SELECT
    brand,
    sum(n)::BIGINT AS n_rows,
    sum(weight * cut) AS markdown_spend,
    max(allowed) AS budget,
    arg_min(nullif((allowed - uncapped_spend) / capped_weight, 'NaN'), cut)
        FILTER (uncapped_spend + cut * capped_weight >= allowed) AS cut_cap
FROM levels
GROUP BY brand
