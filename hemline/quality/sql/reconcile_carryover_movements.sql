-- uses: move_units
SELECT
    sku,
    coalesce(units_in, 0)::BIGINT AS received,
    coalesce(units_back, 0)::BIGINT AS returned,
    coalesce(units_out, 0)::BIGINT AS sold,
    DATE '2026-01-04' + (unit_days // nullif(units_in, 0))::INT AS mean_receipt_date,
    stated_in - received AS received_gap,
    stated_back - returned AS returned_gap,
    stated_out - sold AS sold_gap,
    received_gap = 0 AND returned_gap = 0 AND sold_gap = 0 AS agrees
FROM (
    SELECT
        sku,
        max(coalesce(received_lm, 0)) AS stated_in,
        max(coalesce(returned_lm, 0)) AS stated_back,
        max(coalesce(sold_lm, 0)) AS stated_out
    FROM carryover
    WHERE sku IS NOT NULL
    GROUP BY sku
)
LEFT JOIN (
    SELECT
        sku,
        sum(COLUMNS('^units_')),
        sum(units_in * (moved_on - DATE '2026-01-04')) AS unit_days
    FROM move_units
    WHERE moved_on BETWEEN DATE '2026-01-04' AND DATE '2026-02-02'
    GROUP BY sku
) USING (sku)
