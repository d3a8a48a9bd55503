-- uses: period_activity
SELECT book_id, 'Total' AS account, sum(COLUMNS('_ago_|this_month'))::DECIMAL(28, 2) FROM period_activity
GROUP BY book_id
