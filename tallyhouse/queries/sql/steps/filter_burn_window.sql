-- uses: enrich_postings
SELECT * FROM enrich_postings WHERE xtn_month >= DATE '2010-07-01' AND xtn_month <> DATE '2011-07-01'
