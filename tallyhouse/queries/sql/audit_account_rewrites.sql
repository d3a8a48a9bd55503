WITH used AS (
    SELECT account, count(DISTINCT book_id) AS book_count, count(*) AS posting_count,
           {rewritten_account} AS rewritten
    FROM postings
    WHERE account IS NOT NULL
    GROUP BY account
), tested AS (
    SELECT name, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           list_where(['income_statement', 'balance_sheet', 'net_worth', 'burn', 'savings'], [
               regexp_matches(lowered, 'income|expenses|liabilities')
                   AND NOT regexp_matches(name, '(?s)401K|Depreciation|Amex|\[.*\]'),
               regexp_matches(lowered, 'assets|liabilities')
                   AND NOT regexp_matches(name, '(?s)401K|WePay|Schwab|Vanguard|\[.*\]'),
               regexp_matches(name, 'Assets|Liabilities')
                   AND NOT regexp_matches(name, '(?s)401K|WePay|Schwab|Vanguard|\[.*\]'),
               contains(name, 'Expenses') AND NOT regexp_matches(name, 'Depreciation|Taxes|Interest|Travel'),
               contains(name, 'Assets:Savings')]) AS reports
    FROM (SELECT account AS name FROM used UNION SELECT rewritten FROM used)
)
SELECT account, rewritten, renamed.reports AS counted_in, renamed.reports <> written.reports AS moved,
       book_count, posting_count
FROM used JOIN tested AS written ON written.name = account JOIN tested AS renamed ON renamed.name = rewritten
