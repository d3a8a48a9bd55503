-- uses: rewrite_steps
SELECT book_id, account, commodity, coalesce(becomes, account) AS rewritten, rewrite_id,
       count(*) AS posting_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM postings LEFT JOIN rewrite_steps USING (book_id, account)
GROUP BY ALL
