-- uses: scoped_stock
SELECT
    *,
    CASE
        WHEN brand IS NULL OR season_rank IS NULL OR tier IS NULL THEN 'incomplete'
        WHEN channel IS NULL THEN 'no_channel'
        WHEN n_matched > 0 THEN 'active'
        WHEN n_loose > 0 THEN 'misspelt'
        ELSE 'unused'
    END AS status
FROM (
    SELECT
        brand,
        season_rank,
        tier,
        CASE tier WHEN 0 THEN 'IM' WHEN 3 THEN 'CE' WHEN 2 THEN 'XSLN1' END AS channel,
        n_copies,
        (SELECT count(*) FROM scoped_stock WHERE key = season_rank::VARCHAR || entry.brand)
            AS n_matched,
        (
            SELECT count(*)
            FROM scoped_stock stock
            WHERE exc_tier_season || trim(lower(stock.brand), ' ')
                = season_rank::VARCHAR || trim(lower(entry.brand), ' ')
        ) AS n_loose
    FROM (SELECT *, count(*) AS n_copies FROM brand_exclusions GROUP BY ALL) entry
)
