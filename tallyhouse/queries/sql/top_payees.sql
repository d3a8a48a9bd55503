WITH payees AS (
    SELECT book_id,
           {folded_note} AS payee,
           sum(amount)::DECIMAL(28, 2) AS spent, count(*) AS posting_count
    FROM postings
    WHERE amount IS NOT NULL AND commodity = '$' AND xtn_date BETWEEN DATE '2010-08-01' AND DATE '2011-07-31'
      AND contains(account, 'Expenses') AND account NOT LIKE '%[%]%'
    GROUP BY ALL
)
SELECT book_id, (row_number() OVER (PARTITION BY book_id ORDER BY spent DESC, payee))::INT AS place,
       payee, spent, posting_count, spent::DOUBLE / (sum(spent) OVER (PARTITION BY book_id))::DOUBLE AS share
FROM payees
WHERE payee <> '' AND spent > 0
QUALIFY place <= 5
