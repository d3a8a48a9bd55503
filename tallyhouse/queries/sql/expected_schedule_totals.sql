-- uses: expected_legs
SELECT book_id, xtn_month, account, sum(weight) AS expected_postings,
       sum(if(mean > 0, weight * mean, 0)) AS expected_debits, sum(if(mean < 0, weight * mean, 0)) AS expected_credits
FROM expected_legs
WHERE due_date <= DATE '2011-07-07'
GROUP BY ALL
