-- uses: renamed_postings
SELECT book_id, xtn_month, sum(amount)::DECIMAL(28, 2) AS net_change,
       (sum(sum(amount)) OVER (PARTITION BY book_id ORDER BY xtn_month))::DECIMAL(28, 2) AS total
FROM renamed_postings
WHERE in_net_worth AND xtn_date IS NOT NULL AND amount IS NOT NULL
GROUP BY book_id, xtn_month
