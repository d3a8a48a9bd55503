-- uses: monthly_totals
SELECT * FROM monthly_totals ORDER BY book_id, xtn_month NULLS LAST
