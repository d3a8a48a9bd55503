-- uses: journal_postings
WITH good AS (
    SELECT file_id, count(*) AS posting_count, sum(greatest(amount, 0)) AS debit_total FROM journal_postings
    GROUP BY ALL
), files AS (
    SELECT book_id, file_name, count(*) AS versions_seen, count(*) - count(posting_count) AS versions_rejected,
           arg_max(file_id, (saved_at, file_id)) FILTER (posting_count IS NOT NULL) AS file_id
    FROM journal_files LEFT JOIN good USING (file_id)
    GROUP BY ALL
)
SELECT book_id, file_name, file_id, versions_seen, versions_rejected,
       coalesce(posting_count, 0) AS posting_count, coalesce(debit_total, 0)::DECIMAL(28, 2) AS debit_total
FROM files LEFT JOIN good USING (file_id)
