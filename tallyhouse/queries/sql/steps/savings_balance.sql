-- uses: renamed_postings
SELECT book_id, sum(amount)::DECIMAL(28, 2) AS savings FROM renamed_postings WHERE is_savings GROUP BY ALL
