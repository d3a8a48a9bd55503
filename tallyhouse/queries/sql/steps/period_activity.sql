-- uses: renamed_postings
SELECT book_id, account,
       sum(if(age = 36, amount, 0))::DECIMAL(28, 2) AS years_ago_3,
       sum(if(age = 24, amount, 0))::DECIMAL(28, 2) AS years_ago_2,
       sum(if(age = 12, amount, 0))::DECIMAL(28, 2) AS years_ago_1,
       sum(if(age = 1, amount, 0))::DECIMAL(28, 2) AS months_ago_1,
       sum(if(age = 0, amount, 0))::DECIMAL(28, 2) AS this_month
FROM (SELECT *, date_diff('month', xtn_month, DATE '2011-07-01') AS age FROM renamed_postings)
WHERE in_income_statement AND amount IS NOT NULL AND age IN (0, 1, 12, 24, 36)
GROUP BY ALL
