-- uses: expand_calendar
SELECT rule_id, xtn_date AS due_date, book_id,
       CASE WHEN once AND xtn_date = greatest(start_date, DATE '2008-01-01') THEN 'once'
            WHEN list_contains(month_days, day(xtn_date)) THEN 'day'
            WHEN day_is_list IS NOT TRUE AND list_contains(dows, isodow(xtn_date) - 1) THEN 'dow' END AS reason
FROM expand_calendar JOIN schedule_rules USING (rule_id, book_id)
WHERE reason IS NOT NULL
