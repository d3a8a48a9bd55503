WITH dated AS (
    SELECT book_id, account, date_trunc('month', xtn_date)::DATE AS xtn_month, amount
    FROM postings
    WHERE xtn_date IS NOT NULL AND amount IS NOT NULL AND commodity = '$'
), envelopes AS (
    SELECT book_id, account[2:-2] AS account, xtn_month, amount FROM dated WHERE dated.account LIKE '[Expenses%]'
), both_sides AS (
    SELECT book_id, account, xtn_month, amount AS put_in, 0 AS taken_out FROM envelopes
    UNION ALL
    SELECT book_id, account, xtn_month, 0, amount
    FROM dated JOIN (SELECT book_id, account, min(xtn_month) AS since FROM envelopes
          GROUP BY ALL) USING (book_id, account)
    WHERE xtn_month >= since
)
SELECT book_id, account, xtn_month, sum(put_in)::DECIMAL(28, 2) AS budgeted, sum(taken_out)::DECIMAL(28, 2) AS spent,
       (sum(budgeted - spent) OVER (PARTITION BY book_id, account ORDER BY xtn_month))::DECIMAL(28, 2) AS remaining
FROM both_sides
GROUP BY book_id, account, xtn_month
