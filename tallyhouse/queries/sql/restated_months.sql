-- uses: renamed_postings
SELECT book_id, xtn_month,
       sum(if(received_at < xtn_month + INTERVAL 1 MONTH, amount, 0))::DECIMAL(28, 2) AS total_at_close,
       sum(amount)::DECIMAL(28, 2) AS total_now,
       count(*) FILTER (received_at >= xtn_month + INTERVAL 1 MONTH) AS late_postings,
       max(received_at)::DATE AS last_received
FROM renamed_postings
WHERE in_income_statement AND xtn_date IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
HAVING late_postings > 0
