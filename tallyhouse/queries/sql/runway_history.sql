-- uses: runways, report_months
SELECT * EXCLUDE (as_of) FROM runways SEMI JOIN report_months USING (report_month) WHERE as_of AND active_months > 0
