-- uses: renamed_postings
SELECT book_id, account, commodity, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS balance,
       coalesce(sum(amount) FILTER (xtn_date >= DATE '2011-07-01'), 0)::DECIMAL(28, 2) AS this_month
FROM renamed_postings
WHERE is_virtual AND xtn_date <= DATE '2011-07-31'
GROUP BY ALL
