-- uses: renamed_postings
SELECT book_id, xtn_month,
       if(if(xtn_date >= coalesce(pay_cutover, DATE '2010-12-05'), day(xtn_date) <= 14,
           day(xtn_date) NOT BETWEEN 7 AND 21),
          1, 2) AS pay_period,
       sum(amount)::DECIMAL(28, 2) AS amount, count(*) AS posting_count
FROM renamed_postings LEFT JOIN books USING (book_id)
WHERE xtn_date IS NOT NULL AND amount IS NOT NULL AND commodity = '$' AND contains(account, 'Expenses')
    AND NOT is_virtual
GROUP BY ALL
