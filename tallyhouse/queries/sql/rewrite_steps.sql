-- The winning rule for every name that a book uses or that one of its rules gives.
SELECT book_id, account, rewrite_id, becomes
FROM (SELECT book_id, account FROM postings UNION SELECT book_id, becomes FROM account_rewrites)
JOIN account_rewrites USING (book_id)
WHERE match_text <> '' AND becomes IS NOT NULL AND contains(account, match_text)
  AND (coalesce(unless_text, '') = '' OR NOT contains(account, unless_text))
QUALIFY row_number() OVER (PARTITION BY book_id, account ORDER BY rule_order NULLS LAST, rewrite_id) = 1
