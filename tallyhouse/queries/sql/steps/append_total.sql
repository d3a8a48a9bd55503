-- uses: period_balances
SELECT * FROM period_balances
UNION ALL
SELECT book_id, 'Total', sum(COLUMNS('_ago_|this_month'))::DECIMAL(28, 2) FROM period_balances GROUP BY book_id
