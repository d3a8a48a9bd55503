WITH versions AS (
    SELECT *, 'original' AS op FROM journal_entries
    UNION ALL BY NAME
    SELECT DISTINCT * FROM entry_edits WHERE op = 'put'
    UNION ALL BY NAME
    SELECT DISTINCT edit_id, edited_at, op, txn_id, book_id FROM entry_edits WHERE op = 'delete'
)
SELECT txn_id, (row_number() OVER in_order)::INT AS version_no, op, edit_id, edited_at AS valid_from,
       lead(edited_at) OVER in_order AS valid_to, book_id, xtn_date, payee, legs
FROM versions
WINDOW in_order AS (PARTITION BY txn_id ORDER BY edited_at NULLS FIRST, edit_id)
