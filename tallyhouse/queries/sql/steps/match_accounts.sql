-- uses: enrich_postings
SELECT * FROM enrich_postings WHERE regexp_matches(account, 'Assets|Liabilities')
