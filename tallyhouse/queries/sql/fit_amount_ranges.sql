WITH sums AS (
    SELECT book_id, note, account, count(*) AS posting_count, min(amount) AS low, max(amount) AS high,
           (100 * (3 * sum(amount) - posting_count * (low::DECIMAL(20, 2) + high)))::HUGEINT AS scaled_peak
    FROM postings
    WHERE amount > 0 AND commodity = '$' AND note <> '' AND contains(account, 'Expenses')
    GROUP BY book_id, note, account
    HAVING posting_count >= 8
)
SELECT * EXCLUDE (scaled_peak),
       least(high, greatest(low,
           ((2 * scaled_peak + posting_count) // (2 * posting_count))::DECIMAL(30, 0) * 0.01))::DECIMAL(18, 2)
           AS peak
FROM sums
