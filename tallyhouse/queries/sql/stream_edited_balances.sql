-- uses: balanced_legs
SELECT book_id, account, commodity, sum(amount)::DECIMAL(28, 2) AS balance, count(*) AS leg_count
FROM balanced_legs
WHERE edited
GROUP BY ALL
