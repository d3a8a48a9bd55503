SELECT DISTINCT book_id, xtn_date, strftime(xtn_date, '%Y/%m/%d') AS date_text, xtn_date AS read_back FROM postings
