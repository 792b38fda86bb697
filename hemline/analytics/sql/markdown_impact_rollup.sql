-- uses: price_catalog
SELECT
    ['brand_group', 'brand', 'group', 'total'][1 + grouping(brand, calculation_group)] AS level,
    brand,
    calculation_group,
    count(*) AS n_rows,
    count(*) FILTER (new_pb_im < pb_im) AS n_cut,
    count(*) FILTER (new_pb_im > pb_im) AS n_raised,
    sum(available_qty)::BIGINT AS units,
    sum(available_qty * pb_im) AS value_before,
    sum(available_qty * new_pb_im) AS value_after,
    sum(if(new_pb_im < pb_im, available_qty * (pb_im - new_pb_im), 0)) AS markdown_spend
FROM price_catalog
WHERE im_exc = 'n' AND available_qty > 0 AND new_pb_im IS NOT NULL
GROUP BY CUBE (brand, calculation_group)
HAVING count(*) > 0
