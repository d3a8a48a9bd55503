-- uses: enrich_postings
SELECT DISTINCT book_id, xtn_date, pay_period FROM enrich_postings
