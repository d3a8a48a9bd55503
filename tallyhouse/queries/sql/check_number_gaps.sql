WITH numbers AS (
    SELECT book_id, account, try_cast(checknum AS BIGINT) AS number, count(*) AS uses
    FROM postings
    WHERE amount < 0 AND contains(account, 'Assets') AND regexp_full_match(checknum, '[0-9]{1,15}')
    GROUP BY ALL
)
SELECT book_id, account, number + 1 AS first_number,
       lead(number) OVER (PARTITION BY book_id, account ORDER BY number) - 1 AS last_number,
       'gap' AS finding, 0::BIGINT AS uses
FROM numbers
QUALIFY last_number >= first_number
UNION ALL
SELECT book_id, account, number, number, 'reused', uses FROM numbers WHERE uses > 1
