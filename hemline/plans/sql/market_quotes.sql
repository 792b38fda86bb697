-- Each reseller candidate priced in each market. ``candidate`` tells repeated rows apart.
-- uses: reseller_candidates, markets, book_amounts, fx_percents
SELECT
    *,
    round((1 - ab_new / nullif(ab_price, 0)) * 100) / 100 AS cut,
    round((1 - ab_new / nullif(retail_price, 0)) * 100) / 100 AS discount,
    nullif(cut, 'NaN') AS ab_diff,
    nullif(discount, 'NaN') AS ab_disc
FROM (
    SELECT
        offer.*,
        total,
        reseller.amount AS ab_price,
        retail.amount AS retail_price,
        eur_cost_price * (fx * (fx_percent / 100)) AS cost,
        nullif((1 - cost / nullif(ab_price, 0)) - max_reduction, 'NaN') AS tgm_cap,
        nullif(cost / nullif(1 - (target_cm - total), 0), 'NaN') AS wanted,
        nullif(cost / nullif(1 - tgm_cap, 0), 'NaN') AS lowest,
        CASE
            WHEN ab_price IS NULL OR ab_price <= 0 THEN round(wanted)
            WHEN wanted IS NULL OR lowest IS NULL OR retail_price IS NULL THEN NULL
            ELSE round(least(retail_price * 0.85, greatest(wanted, lowest)))
        END AS ab_new
    FROM (
        SELECT *
        FROM (SELECT *, row_number() OVER () AS candidate FROM reseller_candidates),
            markets,
            fx_percents
    ) offer
    LEFT JOIN book_amounts reseller ON reseller.sku = offer.sku AND reseller.book = reseller_book
    LEFT JOIN book_amounts retail ON retail.sku = offer.sku AND retail.book = retail_book
    LEFT JOIN (
        SELECT price_column, max(if(isnan(total), NULL, total)) AS total
        FROM variable_costs
        GROUP BY price_column
    ) USING (price_column)
)
