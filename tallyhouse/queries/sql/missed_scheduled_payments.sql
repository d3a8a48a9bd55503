-- uses: schedule_due_dates, validate_schedule_rules
WITH certain AS (
    SELECT rule_id, book_id, payees, legs[1].account AS account
    FROM schedule_rules JOIN validate_schedule_rules USING (rule_id, book_id)
    WHERE usable AND coalesce(probability, 1) >= 1
), seen AS (
    SELECT DISTINCT rule_id, xtn_date FROM certain JOIN postings USING (book_id, account)
    WHERE list_contains(payees, note)
)
SELECT rule_id, due_date, book_id, account, max(xtn_date) FILTER (xtn_date < due_date) AS last_seen
FROM certain JOIN schedule_due_dates USING (rule_id, book_id) LEFT JOIN seen USING (rule_id)
GROUP BY ALL
HAVING count(*) FILTER (xtn_date BETWEEN due_date AND due_date + 5) = 0
