-- uses: schedule_due_dates
SELECT rule_id, due_date AS xtn_date, book_id FROM schedule_due_dates WHERE reason = 'once'
