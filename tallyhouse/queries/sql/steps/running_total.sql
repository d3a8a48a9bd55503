-- uses: renamed_postings
SELECT *, (sum(amount) OVER (PARTITION BY book_id ORDER BY xtn_month))::DECIMAL(28, 2) AS total
FROM (
    SELECT book_id, xtn_month, sum(amount)::DECIMAL(28, 2) AS amount
    FROM renamed_postings WHERE is_savings AND xtn_month IS NOT NULL GROUP BY ALL)
