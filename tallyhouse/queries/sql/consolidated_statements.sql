-- uses: renamed_postings, income_statement, balance_sheet
WITH per_book AS (
    SELECT 'income_statement' AS statement, * FROM income_statement
    UNION ALL
    SELECT 'balance_sheet', * FROM balance_sheet
), users AS (
    SELECT 'income_statement' AS statement, unnest([account, 'Total']) AS line, book_id
    FROM renamed_postings
    WHERE in_income_statement AND amount IS NOT NULL
      AND date_diff('month', xtn_month, DATE '2011-07-01') IN (0, 1, 12, 24, 36)
    UNION
    SELECT 'balance_sheet', unnest([account, 'Total']), book_id
    FROM renamed_postings
    WHERE in_balance_sheet AND amount IS NOT NULL AND xtn_month <= DATE '2011-07-01'
), summed AS (
    SELECT statement, account, sum(COLUMNS('_ago_|this_month'))::DECIMAL(28, 2) FROM per_book GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM users WHERE users.statement = summed.statement AND line = account) AS book_count
FROM summed
WHERE years_ago_3 <> 0 OR years_ago_2 <> 0 OR years_ago_1 <> 0 OR months_ago_1 <> 0 OR this_month <> 0
