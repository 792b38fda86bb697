-- uses: price_catalog
WITH offers AS (
    SELECT
        sku,
        eur_cost_price,
        pb_row1,
        unnest(['IM', 'CE', 'XSLN1']) AS channel,
        unnest([im_exc, ce_exc, xs_exc]) AS excluded,
        unnest([pb_im, pb_ce, pb_xsln1]) AS current_price,
        unnest([new_pb_im, new_pb_ce, new_pb_xsln1]) AS new_price
    FROM price_catalog
),
findings AS (
    SELECT
        *,
        unnest(CASE WHEN new_price > 0 THEN [
            if(new_price < eur_cost_price, 'below_cost', NULL),
            if(new_price > pb_row1 / 1.22, 'above_retail', NULL),
            CASE WHEN current_price > 0
                AND nullif(abs(new_price - current_price), 'NaN') > 0.25 * current_price
                THEN 'big_jump'
            END
        ] ELSE ['no_price'] END) AS issue
    FROM offers
    WHERE excluded = 'n'
)
SELECT sku, channel, issue, current_price, new_price, eur_cost_price, pb_row1
FROM findings
WHERE issue IS NOT NULL
