-- uses: renamed_postings, report_months
SELECT book_id, account, report_month AS xtn_month,
       sum(if(dated = report_month, amount, 0))::DECIMAL(28, 2) AS net_change, sum(amount)::DECIMAL(28, 2) AS balance
FROM (
    SELECT book_id, account, xtn_month AS dated, sum(amount) AS amount
    FROM renamed_postings WHERE in_balance_sheet AND amount IS NOT NULL GROUP BY ALL)
JOIN report_months ON dated <= report_month
GROUP BY ALL
