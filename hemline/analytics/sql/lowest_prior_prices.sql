-- Looks up the listed price of each of the thirty days on its own.
-- uses: price_catalog, archived_prices
WITH cuts AS (
    SELECT
        sku,
        unnest(['IM', 'CE', 'XSLN1']) AS channel,
        unnest([max(new_pb_im), max(new_pb_ce), max(new_pb_xsln1)]) AS new_price,
        unnest([max(pb_im), max(pb_ce), max(pb_xsln1)]) AS current_price
    FROM price_catalog
    WHERE sku IS NOT NULL
    GROUP BY sku
),
days AS (
    SELECT *, DATE '2026-02-03' - unnest(range(1, 31))::INT AS listed_on
    FROM cuts
    WHERE 0 < new_price AND new_price < current_price
),
listed AS (
    SELECT
        days.*,
        CASE channel
            WHEN 'IM' THEN pb_im_arc WHEN 'CE' THEN pb_ce_arc ELSE pb_xsln1_arc
        END AS listed_price
    FROM days
    ASOF LEFT JOIN archived_prices listing ON days.sku = listing.sku AND listed_on >= calc_date
)
SELECT
    sku,
    channel,
    new_price,
    current_price,
    (count(*) FILTER (listed_price > 0))::INT AS days_listed,
    least(min(listed_price) FILTER (listed_price > 0), current_price) AS prior_price,
    1 - new_price / current_price AS apparent_discount,
    greatest(1 - new_price / prior_price, 0) AS claimable_discount
FROM listed
GROUP BY sku, channel, new_price, current_price
