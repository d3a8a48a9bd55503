-- uses: period_activity
SELECT * FROM period_activity ORDER BY book_id, account
