SELECT DISTINCT book_id, xtn_date, date_trunc('month', xtn_date)::DATE AS xtn_month FROM postings
