-- uses: renamed_postings
SELECT book_id, xtn_month, account, commodity, sum(amount)::DECIMAL(28, 2) AS amount, count(*) AS posting_count
FROM renamed_postings
GROUP BY ALL
