-- The non-empty lines of all journals, each with its entry and what it would mean as a header or a posting.
WITH lines AS (
    SELECT file_id, book_id, generate_subscripts(parts, 1)::INT AS line_no, rtrim(unnest(parts), E' \t\r') AS line
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM journal_files)
)
SELECT *, NOT regexp_matches(line, '^[ \t]') AS is_header,
       (count(*) FILTER (is_header) OVER (PARTITION BY file_id ORDER BY line_no))::INT AS entry_no,
       if(regexp_matches(line, '^\d{4}/\d\d/\d\d \* ') AND line >= '0001',
          try_cast(replace(line[:10], '/', '-') AS DATE), NULL) AS xtn_date,
       regexp_extract(line, '^    ([^ \t]+(?: [^ \t]+)*)(?:    \$(-?\d{1,12}\.\d\d))?$', ['account', 'amount'])
           AS posting,
       try_cast(posting['amount'] AS DECIMAL(18, 2)) AS amount
FROM lines
WHERE line <> ''
