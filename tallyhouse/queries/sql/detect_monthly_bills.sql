WITH charges AS (
    SELECT book_id, note, account, xtn_date, max(amount) AS amount,
           xtn_date - lag(xtn_date) OVER (PARTITION BY book_id, note, account ORDER BY xtn_date) AS gap,
           count(*) OVER (PARTITION BY book_id, note, account, day(xtn_date)) AS on_this_day
    FROM postings
    WHERE xtn_date IS NOT NULL AND postings.amount > 0 AND commodity = '$' AND note <> ''
      AND contains(account, 'Expenses') AND account NOT LIKE '%[%]%'
    GROUP BY book_id, note, account, xtn_date
)
SELECT book_id, note, account, count(*) AS charges,
       first(day(xtn_date) ORDER BY on_this_day DESC, day(xtn_date))::INT AS usual_day,
       min(xtn_date) AS first_date, arg_min(amount, xtn_date) AS first_amount,
       max(xtn_date) AS last_date, arg_max(amount, xtn_date) AS last_amount
FROM charges
GROUP BY ALL
HAVING count(*) >= 6 AND count(*) FILTER (gap BETWEEN 25 AND 35) >= 0.75 * count(gap)
