-- uses: renamed_postings, report_months
SELECT report_month, book_id, line AS account,
       sum(if(age >= 36, amount, 0))::DECIMAL(28, 2) AS years_ago_3,
       sum(if(age >= 24, amount, 0))::DECIMAL(28, 2) AS years_ago_2,
       sum(if(age >= 12, amount, 0))::DECIMAL(28, 2) AS years_ago_1,
       sum(if(age >= 1, amount, 0))::DECIMAL(28, 2) AS months_ago_1,
       sum(amount)::DECIMAL(28, 2) AS this_month
FROM (
    SELECT report_month, book_id, amount, unnest([account, 'Total']) AS line,
           date_diff('month', xtn_month, report_month) AS age
    FROM (SELECT book_id, account, xtn_month, sum(amount) AS amount
          FROM renamed_postings WHERE in_balance_sheet AND amount IS NOT NULL GROUP BY ALL)
    JOIN report_months ON xtn_month <= report_month)
GROUP BY ALL
HAVING years_ago_3 <> 0 OR years_ago_2 <> 0 OR years_ago_1 <> 0 OR months_ago_1 <> 0 OR this_month <> 0
