-- uses: renamed_postings, report_months, requested_months
-- Burn and runway per book and report month, both from all that is known and `as_of` that month.
-- Money is in whole cents here, which keeps the divisions exact.
WITH months AS (
    SELECT book_id, xtn_month, coalesce(NOT is_virtual AND commodity = '$', false) AS is_real,
           sum((amount::DECIMAL(30, 2) * 100)::HUGEINT) FILTER (is_spending) AS spending,
           sum((amount::DECIMAL(30, 2) * 100)::HUGEINT) FILTER (is_savings) AS saving
    FROM renamed_postings
    GROUP BY ALL
), wanted AS (
    SELECT book_id, report_month FROM (SELECT DISTINCT book_id FROM months), report_months
    UNION
    SELECT book_id, report_month FROM requested_months WHERE report_month IS NOT NULL
), counted AS (
    SELECT *, date_diff('month', xtn_month, report_month) AS age,
           spending IS NOT NULL AND age <= 12 AND if(as_of, is_real AND age > 0, age <> 0) AS in_window
    FROM wanted JOIN months USING (book_id), (VALUES (false), (true)) AS modes(as_of)
), sums AS (
    SELECT as_of, book_id, report_month,
           count(DISTINCT xtn_month) FILTER (in_window) AS active_months,
           sum(spending) FILTER (in_window) AS spent,
           sum(saving) FILTER (NOT as_of OR is_real AND age >= 0) AS saved
    FROM counted
    GROUP BY ALL
), ratios AS (
    SELECT *, sign(spent) * ((2 * abs(spent) + active_months) // nullif(2 * active_months, 0)) AS burn_cents,
           sign(saved) * sign(spent) * ((20 * abs(saved) * active_months + abs(spent)) // nullif(2 * abs(spent), 0))
               AS tenths,
           if(abs(tenths) < 1500000, tenths, NULL)::INT AS near_tenths,
           (report_month + to_months(1 + near_tenths // 10))::DATE + near_tenths % 10 * 3 AS runs_out
    FROM sums
)
SELECT as_of, book_id, report_month, active_months::INT AS active_months,
       (burn_cents::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS burn,
       (saved::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS savings,
       (tenths::DECIMAL(30, 0) * 0.1)::DECIMAL(28, 1) AS months,
       if(year(runs_out) BETWEEN 1 AND 9999, runs_out, NULL) AS drop_dead
FROM ratios
