SELECT DISTINCT book_id, account, {rewritten_account} AS normalized FROM postings
