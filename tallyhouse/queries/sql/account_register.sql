SELECT book_id, account, commodity, xtn_date, received_at, note, amount,
       coalesce(sum(amount) OVER (PARTITION BY book_id, account, commodity ORDER BY xtn_date, received_at),
                0)::DECIMAL(28, 2) AS balance
FROM postings
WHERE xtn_date IS NOT NULL AND account IS NOT NULL
