-- uses: renamed_postings, requested_months
WITH months AS (
    SELECT book_id, xtn_month, in_income_statement, in_balance_sheet, in_net_worth, sum(amount) AS amount, 1 AS known
    FROM renamed_postings
    GROUP BY ALL
)
SELECT request_id, book_id, report_month,
       CASE WHEN report_month IS NULL THEN 'bad_month' WHEN count(known) = 0 THEN 'unknown_book' ELSE 'ok' END
           AS status,
       coalesce(sum(amount) FILTER (in_income_statement AND xtn_month = report_month),
                if(status = 'ok', 0, NULL))::DECIMAL(28, 2) AS income_total,
       coalesce(sum(amount) FILTER (in_balance_sheet AND xtn_month <= report_month),
                if(status = 'ok', 0, NULL))::DECIMAL(28, 2) AS balance_total,
       (sum(amount) FILTER (in_net_worth AND xtn_month <= report_month))::DECIMAL(28, 2) AS net_worth
FROM requested_months LEFT JOIN months USING (book_id)
GROUP BY request_id, book_id, report_month
