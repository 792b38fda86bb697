-- uses: market_quotes
SELECT
    sku, market, eur_cost_price, target_cm, max_reduction, total, ab_price, retail_price, tgm_cap,
    ab_new, ab_diff, ab_disc
FROM market_quotes
