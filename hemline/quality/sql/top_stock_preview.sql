-- uses: priced_stock
SELECT cohort, (row_number() OVER by_value)::INT AS position, sku, stock_on_hand, new_tm, new_pb_im
FROM priced_stock
WHERE in_promo = 'N'
WINDOW by_value AS (
    PARTITION BY cohort
    ORDER BY stock_on_hand DESC NULLS LAST, sku NULLS LAST, new_tm NULLS LAST, new_pb_im NULLS LAST
)
QUALIFY position <= 5
