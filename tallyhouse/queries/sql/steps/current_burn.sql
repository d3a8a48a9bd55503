-- uses: burn_report
SELECT book_id, burn FROM burn_report WHERE burn IS NOT NULL
