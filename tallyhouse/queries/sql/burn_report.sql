-- uses: runways
SELECT book_id, burn, savings, months, drop_dead FROM runways WHERE NOT as_of AND report_month = DATE '2011-07-01'
