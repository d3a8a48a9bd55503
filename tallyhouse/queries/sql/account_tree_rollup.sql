SELECT book_id, commodity, array_to_string(levels[:depth], ':') AS node, depth::INT AS depth,
       sum(if(depth = len(levels), amount, 0))::DECIMAL(28, 2) AS own_amount,
       sum(amount)::DECIMAL(28, 2) AS total_amount, count(*) AS posting_count
FROM (
    SELECT book_id, commodity, amount, string_split(account, ':') AS levels, generate_subscripts(levels, 1) AS depth
    FROM postings
    WHERE amount IS NOT NULL AND xtn_date <= DATE '2011-07-31' AND account NOT LIKE '%[%]%')
GROUP BY ALL
