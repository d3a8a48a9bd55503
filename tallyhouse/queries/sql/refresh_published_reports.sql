WITH early_postings AS (
    SELECT * FROM postings WHERE received_at < TIMESTAMP '2011-08-01'
), earlier AS (
    WITH postings AS (SELECT * FROM early_postings) SELECT *, true AS shown FROM ({publish_monthly_reports})
), later AS (
    SELECT *, true AS shown FROM ({publish_monthly_reports})
)
SELECT report_month, book_id, report, line, earlier.value AS value_before, later.value AS value_after,
       CASE WHEN earlier.shown IS NULL THEN 'added' WHEN later.shown IS NULL THEN 'removed'
            WHEN earlier.value IS DISTINCT FROM later.value THEN 'changed' ELSE 'same' END AS status
FROM earlier FULL JOIN later USING (report_month, book_id, report, line)
