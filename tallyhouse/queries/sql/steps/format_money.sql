SELECT book_id, amount, coalesce('$' || amount, '') AS amount_text FROM postings WHERE commodity = '$'
