-- uses: enrich_postings
SELECT * FROM enrich_postings WHERE xtn_month <= DATE '2011-07-01'
