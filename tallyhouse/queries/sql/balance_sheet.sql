-- uses: backfill_balance_sheets
SELECT * EXCLUDE (report_month) FROM backfill_balance_sheets WHERE report_month = DATE '2011-07-01'
