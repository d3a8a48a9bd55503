-- uses: runways
SELECT book_id, burn, savings, months FROM runways WHERE as_of AND report_month = DATE '2011-07-01'
