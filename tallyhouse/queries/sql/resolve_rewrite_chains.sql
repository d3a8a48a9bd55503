-- uses: rewrite_steps
WITH RECURSIVE walks AS (
    SELECT DISTINCT book_id, account, [account] AS names, false AS looped FROM postings WHERE account IS NOT NULL
    UNION ALL
    SELECT walks.book_id, walks.account, list_append(names, becomes), list_contains(names, becomes)
    FROM walks JOIN rewrite_steps AS step ON step.book_id = walks.book_id AND step.account = names[-1]
    WHERE NOT looped AND becomes <> step.account
)
SELECT book_id, account, if(looped, NULL, names[-1]) AS final_account,
       if(looped, NULL, len(names) - 1)::INT AS changes, looped
FROM walks
QUALIFY row_number() OVER (PARTITION BY book_id, account ORDER BY len(names) DESC) = 1
