-- One row per archived SKU and run.
SELECT
    sku,
    calc_date,
    max(if(isnan(pb_im_arc), NULL, pb_im_arc)) AS pb_im_arc,
    max(if(isnan(pb_ce_arc), NULL, pb_ce_arc)) AS pb_ce_arc,
    max(if(isnan(pb_xsln1_arc), NULL, pb_xsln1_arc)) AS pb_xsln1_arc
FROM price_archive
WHERE sku IS NOT NULL
GROUP BY sku, calc_date
