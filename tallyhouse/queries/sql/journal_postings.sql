-- uses: journal_lines, validate_journals
SELECT file_id, entry_no,
       (row_number() OVER (PARTITION BY file_id, entry_no ORDER BY leg.line_no) - 1)::INT AS posting_idx,
       head.book_id, head.xtn_date, head.line[14:] AS note, leg.posting.account AS account, '$' AS commodity,
       coalesce(leg.amount, -sum(leg.amount) OVER (PARTITION BY file_id, entry_no))::DECIMAL(18, 2) AS amount,
       '*' AS cleared, leg.amount IS NULL AS inferred
FROM journal_lines AS head JOIN journal_lines AS leg USING (file_id, entry_no)
WHERE head.is_header AND NOT leg.is_header AND file_id NOT IN (SELECT file_id FROM validate_journals)
