-- uses: requested_months
SELECT request_id, book_id, report_month, if(year(COLUMNS('_ago_')) >= 1, COLUMNS('_ago_')::DATE, NULL),
       report_month AS this_month
FROM (
    SELECT *, report_month - INTERVAL 3 YEAR AS years_ago_3, report_month - INTERVAL 2 YEAR AS years_ago_2,
           report_month - INTERVAL 1 YEAR AS years_ago_1, report_month - INTERVAL 1 MONTH AS months_ago_1
    FROM requested_months)
