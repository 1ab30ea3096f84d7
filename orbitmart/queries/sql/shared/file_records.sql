WITH cut AS (
    SELECT file_id,
        CASE WHEN content = '' OR ends_with(content, chr(10)) THEN content
             ELSE content || chr(13) || chr(10) END AS whole,
        regexp_extract_all(whole, '(?:"(?:[^"]|"")*"|[^",\r\n]*)(?:,|\r?\n)') AS pieces
    FROM feed_files
), fields AS (
    SELECT file_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM cut WHERE array_to_string(pieces, '') = whole
), numbered AS (
    SELECT *, regexp_replace(piece, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (ends_with(piece, chr(10))) OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS record_number
    FROM fields
)
SELECT file_id, record_number,
    list(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
              ELSE nullif(field, '') END ORDER BY place) AS f
FROM numbered
GROUP BY file_id, record_number
