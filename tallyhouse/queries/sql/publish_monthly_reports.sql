-- uses: backfill_income_statements, backfill_balance_sheets, net_worth_by_month, runways, report_months
SELECT * REPLACE (value::DECIMAL(28, 2) AS value)
FROM (
    SELECT report_month, book_id, 'income_statement' AS report, account AS line, this_month AS value
    FROM backfill_income_statements
    UNION ALL
    SELECT report_month, book_id, 'balance_sheet', account, this_month FROM backfill_balance_sheets
    UNION ALL
    SELECT report_month, book_id, 'net_worth_by_month', xtn_month::VARCHAR, total
    FROM net_worth_by_month JOIN report_months ON xtn_month <= report_month
    UNION ALL
    SELECT report_month, book_id, 'burn_report', unnest(['burn', 'months']), unnest([burn, months])
    FROM runways WHERE NOT as_of)
WHERE report_month IN (DATE '2011-06-01', DATE '2011-07-01')
