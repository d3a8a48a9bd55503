-- uses: enrich_postings
SELECT * FROM enrich_postings WHERE account NOT LIKE '%[%]%'
