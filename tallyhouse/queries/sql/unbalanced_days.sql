SELECT book_id, xtn_date, commodity, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS imbalance,
       count(*) - count(amount) AS missing_amounts, count(*) - count(account) AS missing_accounts,
       count(*) AS posting_count
FROM postings
GROUP BY ALL
HAVING imbalance <> 0 OR missing_amounts + missing_accounts > 0
