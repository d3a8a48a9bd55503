-- uses: renamed_postings
SELECT book_id, xtn_month, sum(amount)::DECIMAL(28, 2) AS amount FROM renamed_postings WHERE is_spending GROUP BY ALL
