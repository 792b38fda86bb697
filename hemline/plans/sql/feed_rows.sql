-- Feed rows with the columns of both feeds, NaN as null and their dates parsed.
-- uses: raw_rows
SELECT
    * REPLACE (
        if(isnan(eur_cost_price), NULL, eur_cost_price) AS eur_cost_price,
        if(isnan(net_whs_value), NULL, net_whs_value) AS net_whs_value,
        if(isnan(pb_row1), NULL, pb_row1) AS pb_row1,
        if(isnan(pb_im), NULL, pb_im) AS pb_im,
        if(isnan(pb_ce), NULL, pb_ce) AS pb_ce,
        if(isnan(pb_xsln1), NULL, pb_xsln1) AS pb_xsln1,
        if(isnan(pb_gb), NULL, pb_gb) AS pb_gb
    ),
    CASE WHEN publishing_date NOT LIKE '0000%'
        THEN try_cast(regexp_extract(publishing_date, '^\d{4}-\d\d-\d\d') AS DATE)
    END AS published_on,
    CASE WHEN avg_ops_date NOT LIKE '0000%'
        THEN try_cast(regexp_extract(avg_ops_date, '^\d{4}-\d\d-\d\d') AS DATE)
    END AS received_on
FROM (SELECT * FROM raw_rows UNION ALL BY NAME SELECT * FROM carryover WHERE false)
