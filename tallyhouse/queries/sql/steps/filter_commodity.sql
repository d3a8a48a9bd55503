-- uses: enrich_postings
SELECT * FROM enrich_postings WHERE commodity = '$'
