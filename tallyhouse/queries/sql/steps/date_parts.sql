SELECT DISTINCT book_id, xtn_date, day(xtn_date)::INT AS day, (isodow(xtn_date) - 1)::INT AS weekday FROM postings
