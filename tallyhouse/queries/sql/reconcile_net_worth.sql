-- uses: renamed_postings
SELECT book_id,
       sum(if(in_net_worth, amount, 0))::DECIMAL(28, 2) AS net_worth,
       sum(if(in_balance_sheet AND NOT in_net_worth, amount, 0))::DECIMAL(28, 2) AS case_gap,
       sum(if(in_balance_sheet, amount, 0))::DECIMAL(28, 2) AS balance_total,
       sum(if(in_balance_sheet OR is_virtual, 0, amount))::DECIMAL(28, 2) AS excluded_total,
       sum(if(is_virtual, amount, 0))::DECIMAL(28, 2) AS virtual_total,
       sum(amount)::DECIMAL(28, 2) AS grand_total
FROM renamed_postings
WHERE regexp_matches(lowered, 'assets|liabilities') AND commodity = '$'
  AND amount IS NOT NULL AND xtn_date <= DATE '2011-07-31'
GROUP BY book_id
