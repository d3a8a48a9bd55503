WITH parts AS (
    SELECT * EXCLUDE (net),
           bool_and(amount IS NOT NULL AND net = 0) OVER (PARTITION BY book_id, xtn_date, note, checknum, received_at)
               AS alone
    FROM (
        SELECT *, sum(amount) OVER (PARTITION BY book_id, xtn_date, note, checknum, received_at, commodity) AS net
        FROM postings)
), summed AS (
    SELECT *, sum(amount) OVER (PARTITION BY book_id, xtn_date, note, checknum, alone, arrival, commodity) AS net
    FROM (SELECT *, if(alone, received_at, NULL) AS arrival FROM parts)
)
SELECT * EXCLUDE (net, alone, arrival),
       bool_and(amount IS NOT NULL AND net = 0) OVER (PARTITION BY book_id, xtn_date, note, checknum, alone, arrival)
           AS balanced,
       dense_rank() OVER (
           PARTITION BY book_id
           ORDER BY xtn_date NULLS FIRST, note NULLS FIRST, checknum NULLS FIRST, alone, arrival NULLS FIRST) AS txn_no
FROM summed
