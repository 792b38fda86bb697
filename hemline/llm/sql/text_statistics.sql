WITH
texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [
            line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')
        ] AS lines
    FROM documents
),
windows AS (
    SELECT DISTINCT
        doc_id,
        unnest(range(1, len(words) - 3)) AS first,
        unnest([words[start:start + 4] FOR start IN range(1, len(words) - 3)]) AS five_words
    FROM texts
),
repeated AS (
    SELECT doc_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five_words) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT first + step) AS n_covered
    FROM repeated, range(5) AS steps(step)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
