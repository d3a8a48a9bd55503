-- uses: backfill_income_statements
SELECT * EXCLUDE (report_month) FROM backfill_income_statements WHERE report_month = DATE '2011-07-01'
