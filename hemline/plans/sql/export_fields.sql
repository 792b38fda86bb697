-- The fields of each exported line, unquoted.
SELECT
    *,
    [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM (
    SELECT *, if(line_no = 1 AND line[1] = chr(65279), line[2:], line) AS text FROM export_lines
)
