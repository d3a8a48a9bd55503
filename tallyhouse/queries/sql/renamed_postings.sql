-- Postings with their month and rewritten account, and the tests that reports make on that account.
SELECT *,
       account LIKE '%[%]%' AS is_virtual,
       regexp_matches(lowered, 'income|expenses|liabilities')
           AND NOT regexp_matches(account, '401K|Depreciation|Amex')
           AND NOT is_virtual AND commodity = '$' AS in_income_statement,
       regexp_matches(lowered, 'assets|liabilities')
           AND NOT regexp_matches(account, '401K|WePay|Schwab|Vanguard')
           AND NOT is_virtual AND commodity = '$' AS in_balance_sheet,
       in_balance_sheet AND regexp_matches(account, 'Assets|Liabilities') AS in_net_worth,
       contains(account, 'Expenses') AND NOT regexp_matches(account, 'Depreciation|Taxes|Interest|Travel')
           AS is_spending,
       contains(account, 'Assets:Savings') AS is_savings
FROM (
    SELECT *, translate(account, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM (
        SELECT * REPLACE ({rewritten_account} AS account), date_trunc('month', xtn_date)::DATE AS xtn_month
        FROM postings))
