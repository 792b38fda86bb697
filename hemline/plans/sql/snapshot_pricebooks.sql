-- uses: book_amounts
SELECT sku, DATE '2026-02-03' AS calc_date, * EXCLUDE (sku)
FROM (
    PIVOT book_amounts
    ON book IN (
        '09ROW1_AB' AS row1_ab, '09ROW_AB' AS row_ab, '09AU_AB' AS au_ab, '09KR_AB' AS kr_ab,
        '09CN_AB' AS cn_ab, '09GB_AB' AS gb_ab, '09US_AB' AS us_ab, '09JP_AB' AS jp_ab,
        '09HK_AB' AS hk_ab, '09ROW1' AS row1, '09ROW' AS row_, '09AU' AS au, '09KR' AS kr,
        '09CN' AS cn, '09GB' AS gb, '09US' AS us, '09JP' AS jp, '09HKMO' AS hk
    )
    USING max(amount)
    GROUP BY sku
)
