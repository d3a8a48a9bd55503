SELECT book_id, account, commodity,
       sum(if(age IS NULL, amount, 0))::DECIMAL(28, 2) AS cleared_balance,
       sum(if(age BETWEEN 0 AND 30, amount, 0))::DECIMAL(28, 2) AS open_0_30,
       sum(if(age BETWEEN 31 AND 90, amount, 0))::DECIMAL(28, 2) AS open_31_90,
       sum(if(age > 90, amount, 0))::DECIMAL(28, 2) AS open_over_90,
       count(age) AS open_count, arg_max(xtn_date, age) AS oldest_open
FROM (SELECT *, if(cleared = '*', NULL, DATE '2011-07-31' - xtn_date) AS age FROM postings)
WHERE amount IS NOT NULL AND xtn_date <= DATE '2011-07-31' AND account NOT LIKE '%[%]%'
  AND regexp_matches(translate(account, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      'assets|liabilities')
GROUP BY ALL
HAVING open_count > 0
