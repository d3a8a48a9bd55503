SELECT received_at::DATE AS received_on, count(*) AS posting_count,
       count(*) FILTER (xtn_date IS NULL OR account IS NULL OR commodity IS NULL OR amount IS NULL) AS incomplete_count,
       count(*) FILTER (date_trunc('month', xtn_date) < date_trunc('month', received_at)) AS late_count,
       count(*) FILTER (xtn_date > received_at::DATE) AS future_count,
       max(received_at::DATE - xtn_date)::INT AS max_lag_days,
       date_trunc('month', min(xtn_date))::DATE AS oldest_month
FROM postings
GROUP BY ALL
