WITH leads AS (
    SELECT txn_id, book_id, xtn_date, [leg FOR leg IN legs IF leg.amount IS NOT NULL][1] AS lead,
           translate(trim(payee, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM journal_entries
    WHERE xtn_date IS NOT NULL AND payee IS NOT NULL
)
SELECT txn_id, book_id, lag(txn_id) OVER alike AS earlier_txn_id,
       (xtn_date - lag(xtn_date) OVER alike)::INT AS days_apart, lead.amount AS amount
FROM leads
WHERE lead.amount IS NOT NULL
WINDOW alike AS (PARTITION BY book_id, name, lead ORDER BY xtn_date, txn_id)
QUALIFY days_apart <= 3
