-- The channels that each exclusion key is barred from.
SELECT
    season_rank::VARCHAR || brand AS key,
    bool_or(tier = 0) AS bars_im,
    bool_or(tier = 3) AS bars_ce,
    bool_or(tier = 2) AS bars_xsln1
FROM brand_exclusions
GROUP BY key
