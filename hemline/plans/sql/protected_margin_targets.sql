-- uses: scoped_stock, protections
SELECT sku, brand, subcat_merch, protected, if(protected, 0.30, 0.25)::DOUBLE AS ideal_tm
FROM scoped_stock LEFT JOIN protections ON lower(brand) || lower(subcat_merch) = brand_subcat
WHERE feed = 'products'
