SELECT * EXCLUDE (received_at) FROM postings
