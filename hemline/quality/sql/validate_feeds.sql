-- uses: feed_rows
SELECT feed, sku, rule, count(*) AS n_rows
FROM (
    SELECT
        feed,
        sku,
        unnest([
            if(sku IS NULL, 'null_sku', NULL),
            if(in_own_feed > 1, 'repeated_sku', NULL),
            if(in_any_feed > in_own_feed, 'in_both_feeds', NULL),
            if(published_on IS NULL, 'bad_publishing_date', NULL),
            if(available_qty >= 0, NULL, 'bad_quantity'),
            if(eur_cost_price > 0, NULL, 'bad_cost'),
            if(pb_im > 0, NULL, 'bad_current_price'),
            if(pb_row1 > 0, NULL, 'bad_retail_price'),
            if(known_group, NULL, 'unknown_group'),
            if(avg_ops_date IS NOT NULL AND received_on IS NULL, 'bad_ops_date', NULL)
        ]) AS rule
    FROM (
        SELECT
            *,
            count(sku) OVER (PARTITION BY sku, feed) AS in_own_feed,
            count(sku) OVER (PARTITION BY sku) AS in_any_feed,
            season_group IN (
                '1. Carry-Overs', '2. Seasonal no MD', '3. Seasonal', '4. Restricted',
                '4. Restricted Categories'
            ) AS known_group
        FROM feed_rows
    )
)
WHERE rule IS NOT NULL
GROUP BY feed, sku, rule
