-- The entries as typed, and again as they stand once `edited`.
WITH last_edits AS (
    SELECT * FROM entry_edits
    WHERE op IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT false AS edited, * FROM journal_entries
UNION ALL BY NAME
SELECT true AS edited, * FROM journal_entries ANTI JOIN last_edits USING (txn_id)
UNION ALL BY NAME
SELECT true AS edited, txn_id, book_id, xtn_date, payee, legs, edit_id AS last_edit_id FROM last_edits WHERE op = 'put'
