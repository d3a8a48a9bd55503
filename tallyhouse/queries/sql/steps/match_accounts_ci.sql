-- uses: enrich_postings
SELECT * FROM enrich_postings WHERE regexp_matches(translate(account, 'ABEILST', 'abeilst'), 'assets|liabilities')
