-- In-season stock with the day from which it is expected to sell.
-- uses: scoped_stock
SELECT
    *,
    CASE WHEN season LIKE 'SS%' THEN
        CASE
            WHEN lower(subcat) IN ('scarves', 'gloves', 'coats') THEN 2
            WHEN lower(subcat) IN ('jackets', 'sweatshirts', 'knitwear', 'pullovers', 'boots')
                THEN 3
            WHEN lower(subcat) IN ('shirts', 'dresses', 'blazers', 'heels', 'lace ups', 'platforms')
                THEN 4
            WHEN lower(subcat) IN (
                'hats', 't-shirts', 'tops', 'shorts', 'polo shirts', 'track pants', 'slip ons',
                'flats', 'sandals', 'slides', 'loafers'
            ) THEN 5
            WHEN lower(subcat) IN ('sunglasses', 'swimwear') THEN 6
        END
    ELSE
        CASE
            WHEN lower(subcat) IN ('sunglasses', 'shorts', 'swimwear', 'slides') THEN 9
            WHEN lower(subcat) IN (
                't-shirts', 'tops', 'shirts', 'sweatshirts', 'dresses', 'polo shirts',
                'track pants', 'blazers', 'slip ons', 'flats', 'sandals', 'loafers', 'platforms'
            ) THEN 10
            WHEN lower(subcat) IN (
                'hats', 'scarves', 'gloves', 'jackets', 'knitwear', 'coats', 'pullovers', 'boots',
                'heels', 'lace ups'
            ) THEN 11
        END
    END AS start_month,
    greatest(published_on, make_date(2000 + try_cast(season[3:] AS INT), start_month, 1))
        AS adjusted_date
FROM scoped_stock
WHERE cohort IN ('new', 'current')
