-- uses: account_flows
WITH RECURSIVE links AS (
    SELECT book_id, from_account, to_account, count(DISTINCT from_account) OVER (PARTITION BY book_id) AS longest_path
    FROM account_flows
    WHERE commodity = '$' AND from_account IS NOT NULL AND to_account IS NOT NULL
), walks AS (
    SELECT book_id, from_account AS source_account, to_account AS account, 1 AS hops, from_account AS via
    FROM links WHERE starts_with(from_account, 'Income')
    UNION
    SELECT walks.book_id, source_account, to_account, hops + 1, from_account
    FROM walks JOIN links ON walks.book_id = links.book_id AND account = from_account
    WHERE hops < longest_path
)
SELECT * FROM walks
WHERE account <> source_account
QUALIFY row_number() OVER (PARTITION BY book_id, source_account, account ORDER BY hops, via) = 1
