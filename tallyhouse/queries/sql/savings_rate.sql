-- uses: renamed_postings
WITH years AS (
    SELECT book_id, year(xtn_date)::INT AS xtn_year,
           coalesce(translate(kind, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'unknown') AS kind,
           sum(if(contains(account, 'Income'), -amount, 0))::DECIMAL(28, 2) AS income,
           sum(if(contains(account, 'Expenses') AND NOT contains(account, 'Income'), amount, 0))::DECIMAL(28, 2)
               AS spending
    FROM renamed_postings LEFT JOIN books USING (book_id)
    WHERE xtn_date IS NOT NULL AND amount IS NOT NULL AND commodity = '$' AND NOT is_virtual
    GROUP BY ALL
), rated AS (
    SELECT *, (income * 100)::HUGEINT AS earned, ((income - spending) * 100)::HUGEINT AS kept,
           ((sign(kept) * ((20000 * abs(kept) + earned) // (2 * earned)))::DECIMAL(30, 0) * 0.0001)::DECIMAL(28, 4)
               AS rate
    FROM years
    WHERE income > 0
)
SELECT * EXCLUDE (earned, kept), rank() OVER (PARTITION BY kind, xtn_year ORDER BY rate DESC) AS peer_rank,
       count(*) OVER (PARTITION BY kind, xtn_year) AS peer_count
FROM rated
