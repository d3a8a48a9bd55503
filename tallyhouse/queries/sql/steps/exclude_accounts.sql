-- uses: enrich_postings
SELECT * FROM enrich_postings WHERE NOT regexp_matches(account, '401K|WePay|Schwab|Vanguard')
