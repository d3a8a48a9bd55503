WITH days AS (
    SELECT book_id, account, xtn_date,
           sum(sum(amount)) OVER (PARTITION BY book_id, account ORDER BY xtn_date) AS balance
    FROM postings
    WHERE amount IS NOT NULL AND commodity = '$' AND xtn_date <= DATE '2011-07-31'
      AND contains(account, 'Assets') AND account NOT LIKE '%[%]%'
    GROUP BY book_id, account, xtn_date
), recoveries AS (
    SELECT *, min(xtn_date) FILTER (balance >= 0) OVER (PARTITION BY book_id, account ORDER BY xtn_date DESC)
        AS recovered_on
    FROM days
)
SELECT book_id, account, min(xtn_date) AS start_date, recovered_on,
       (coalesce(recovered_on, DATE '2011-08-01') - start_date)::INT AS days_overdrawn,
       min(balance)::DECIMAL(28, 2) AS lowest_balance
FROM recoveries
WHERE balance < 0
GROUP BY book_id, account, recovered_on
