-- uses: net_worth_by_month
WITH RECURSIVE own AS (
    SELECT book_id, coalesce(arg_max(total, xtn_month), 0)::DECIMAL(28, 2) AS own_net_worth
    FROM books LEFT JOIN net_worth_by_month USING (book_id)
    GROUP BY book_id
), placed AS (
    SELECT book_id, [book_id] AS path FROM books
    WHERE NOT EXISTS (FROM books AS up WHERE up.book_id = books.parent_book_id)
    UNION ALL
    SELECT books.book_id, list_append(path, books.book_id) FROM books JOIN placed ON parent_book_id = placed.book_id
), families AS (
    SELECT head AS book_id, count(*) AS group_books, sum(own_net_worth)::DECIMAL(28, 2) AS group_net_worth
    FROM (SELECT unnest(path) AS head, own_net_worth FROM placed JOIN own USING (book_id))
    GROUP BY head
)
SELECT book_id, path[1] AS root_book_id, (len(path) - 1)::INT AS depth, path IS NULL AS looped,
       own_net_worth, group_books, group_net_worth
FROM own LEFT JOIN placed USING (book_id) LEFT JOIN families USING (book_id)
