-- uses: renamed_postings
SELECT book_id, xtn_date, xtn_month,
       if(if(xtn_date >= DATE '2010-12-05', day(xtn_date) <= 14, day(xtn_date) NOT BETWEEN 7 AND 21), 1, 2)
           AS pay_period,
       account, amount, commodity
FROM renamed_postings
