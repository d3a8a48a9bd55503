-- uses: runways
SELECT book_id, months, drop_dead FROM runways WHERE as_of AND report_month = DATE '2011-07-01'
