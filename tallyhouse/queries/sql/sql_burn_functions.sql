-- uses: runways, requested_months
SELECT request_id, book_id, report_month, burn, months
FROM requested_months LEFT JOIN (FROM runways WHERE NOT as_of) USING (book_id, report_month)
