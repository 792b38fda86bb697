-- uses: price_catalog
SELECT calc_date, sku, pb_im_arc, pb_ce_arc, pb_xsln1_arc
FROM price_archive
WHERE calc_date <> DATE '2026-02-03'
UNION ALL
SELECT DATE '2026-02-03', sku, new_pb_im, new_pb_ce, new_pb_xsln1
FROM price_catalog
WHERE new_pb_im IS DISTINCT FROM 0
