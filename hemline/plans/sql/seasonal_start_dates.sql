-- uses: started_stock
SELECT cohort, sku, subcat, published_on AS publishing_date, adjusted_date FROM started_stock
