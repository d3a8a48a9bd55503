-- uses: journal_lines
SELECT file_id, entry_no, book_id, min(line_no) AS line_no,
       CASE WHEN entry_no = 0 THEN 'orphan'
            WHEN count(xtn_date) = 0 THEN 'header'
            WHEN bool_or(NOT is_header AND posting.account = '') THEN 'posting'
            WHEN count(amount) = 0 THEN 'no_amount'
            WHEN count(*) - 1 - count(amount) > 1 THEN 'many_blanks'
            WHEN count(*) - 1 = count(amount) AND sum(amount) <> 0 THEN 'unbalanced' END AS fault
FROM journal_lines
GROUP BY file_id, entry_no, book_id
HAVING fault IS NOT NULL
UNION ALL
SELECT file_id, 0, book_id, NULL, 'empty' FROM journal_files ANTI JOIN journal_lines USING (file_id)
