WITH carried AS (
    SELECT book_id, commodity, account, sum(amount) AS amount
    FROM postings
    WHERE xtn_date < DATE '2010-01-01' AND regexp_matches(
        translate(account, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'assets|liabilities')
    GROUP BY ALL
), legs AS (
    SELECT * FROM carried
    UNION ALL
    SELECT book_id, commodity, 'Equity:Opening Balances', -sum(amount) FROM carried GROUP BY book_id, commodity
)
SELECT * EXCLUDE (received_at), false AS opening FROM postings WHERE xtn_date IS NULL OR xtn_date >= DATE '2010-01-01'
UNION ALL
SELECT book_id, DATE '2009-12-31', NULL, 'Opening Balances', account, commodity, amount, '*', NULL, true
FROM legs WHERE amount <> 0
