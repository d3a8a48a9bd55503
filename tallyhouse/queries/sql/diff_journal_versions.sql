-- uses: journal_postings
WITH pairs AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY book_id, file_name ORDER BY saved_at, file_id) AS previous_file_id
    FROM journal_files SEMI JOIN journal_postings USING (file_id)
    QUALIFY previous_file_id IS NOT NULL
)
SELECT pairs.*, book_id, xtn_date, note, account, amount,
       count(*) FILTER (leg.file_id = previous_file_id) AS copies_before,
       count(*) FILTER (leg.file_id = pairs.file_id) AS copies_after
FROM pairs JOIN journal_postings AS leg ON leg.file_id IN (pairs.file_id, previous_file_id)
GROUP BY ALL
HAVING copies_before <> copies_after
