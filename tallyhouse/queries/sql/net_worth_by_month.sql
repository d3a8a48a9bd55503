-- uses: renamed_postings
SELECT book_id, xtn_month, (sum(sum(amount)) OVER (PARTITION BY book_id ORDER BY xtn_month))::DECIMAL(28, 2) AS total
FROM renamed_postings
WHERE in_net_worth AND xtn_date <= DATE '2011-07-31'
GROUP BY book_id, xtn_month
