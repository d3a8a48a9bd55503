SELECT book_id, commodity, account,
       sum(greatest(amount, 0))::DECIMAL(28, 2) AS debits,
       sum(least(amount, 0))::DECIMAL(28, 2) AS credits,
       sum(amount)::DECIMAL(28, 2) AS balance,
       (sum(sum(amount)) OVER (PARTITION BY book_id, commodity))::DECIMAL(28, 2) AS book_imbalance
FROM postings
WHERE amount IS NOT NULL AND xtn_date <= DATE '2011-07-31'
GROUP BY book_id, commodity, account
