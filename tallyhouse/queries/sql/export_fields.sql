-- The eight unquoted texts of every record of the exports that are well-formed CSV.
WITH well_formed AS (
    SELECT export_id, book_id, if(ends_with(body, chr(10)), body, body || E'\r\n') AS ended
    FROM csv_exports
    WHERE regexp_full_match(ended, '((("([^"]|"")*"|[^,"\r\n]*),){7}("([^"]|"")*"|[^,"\r\n]*)\r?\n)+')
), fields AS (
    SELECT export_id, book_id, unnest(texts) AS text, generate_subscripts(texts, 1) - 1 AS position
    FROM (SELECT *, regexp_extract_all(ended, '("(?:[^"]|"")*"|[^,"\r\n]*)(?:,|\r?\n)', 1) AS texts FROM well_formed)
)
SELECT export_id, book_id,
       list(if(starts_with(text, '"'), replace(text[2:-2], '""', '"'), nullif(text, '')) ORDER BY position) AS field
FROM fields
GROUP BY export_id, book_id, position // 8
