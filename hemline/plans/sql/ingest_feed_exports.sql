-- uses: export_fields
WITH records AS (
    SELECT record.*, header.fields AS names
    FROM export_fields record
    LEFT JOIN export_fields header ON header.file_id = record.file_id AND header.line_no = 1
    WHERE record.line_no > 1 AND record.line <> ''
),
cells AS (
    SELECT file_id, line_no, unnest(names) AS name, unnest(fields) AS cell FROM records
),
bad_numbers AS (
    SELECT DISTINCT file_id, line_no, true AS bad
    FROM cells
    WHERE cell <> '' AND CASE
        WHEN name = 'available_qty'
            THEN NOT regexp_full_match(cell, '-?\d+') OR try_cast(cell AS BIGINT) IS NULL
        WHEN name IN (
            'eur_cost_price', 'net_whs_value', 'pb_row1', 'pb_im', 'pb_ce', 'pb_xsln1', 'pb_gb'
        ) THEN NOT regexp_full_match(cell, '-?(\d+\.?\d*|\.\d+)')
    END
),
checked AS (
    SELECT
        file_id,
        line_no,
        export_date,
        CASE
            WHEN names IS NULL OR NOT list_contains(names, 'sku') THEN 'no_header'
            WHEN len(fields) <> len(names) THEN 'field_count'
            WHEN bad THEN 'bad_number'
            ELSE 'ok'
        END AS status
    FROM records LEFT JOIN bad_numbers USING (file_id, line_no)
),
accepted AS (
    PIVOT (FROM cells JOIN checked USING (file_id, line_no) WHERE status = 'ok' AND cell <> '')
    ON name IN (
        'sku', 'brand', 'season', 'season_group', 'publishing_date', 'available_qty',
        'eur_cost_price', 'net_whs_value', 'pb_row1', 'pb_im', 'pb_ce', 'pb_xsln1', 'pb_gb',
        'private_high', 'private_medium', 'public_high', 'public_medium', 'online_com', 'online_im',
        'subcat', 'subcat_merch'
    )
    USING max(cell)
    GROUP BY file_id, line_no
)
SELECT
    * REPLACE (
        available_qty::BIGINT AS available_qty,
        eur_cost_price::DOUBLE AS eur_cost_price,
        net_whs_value::DOUBLE AS net_whs_value,
        pb_row1::DOUBLE AS pb_row1,
        pb_im::DOUBLE AS pb_im,
        pb_ce::DOUBLE AS pb_ce,
        pb_xsln1::DOUBLE AS pb_xsln1,
        pb_gb::DOUBLE AS pb_gb
    )
FROM checked LEFT JOIN accepted USING (file_id, line_no)
