-- uses: expected_schedule_totals
WITH actuals AS (
    SELECT book_id, date_trunc('month', xtn_date)::DATE AS xtn_month, account, sum(amount)::DECIMAL(28, 2) AS actual
    FROM postings
    WHERE commodity = '$' AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT book_id, xtn_month, account, expected_debits + expected_credits AS planned, actual,
       if(abs(planned) >= 0.005, actual::DOUBLE / planned, NULL) AS ratio,
       CASE WHEN planned IS NULL THEN 'unplanned' WHEN actual IS NULL THEN 'unspent' ELSE 'both' END AS status
FROM expected_schedule_totals FULL JOIN actuals USING (book_id, xtn_month, account)
WHERE contains(account, 'Expenses') AND xtn_month BETWEEN DATE '2008-01-01' AND DATE '2011-06-01'
