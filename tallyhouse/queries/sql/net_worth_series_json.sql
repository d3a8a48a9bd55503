-- uses: net_worth_by_month
SELECT book_id, count(*)::INT AS points,
       '[' || string_agg(format('["{}",{}]', xtn_month, coalesce(total::VARCHAR, 'null')), ',' ORDER BY xtn_month)
           || ']' AS series
FROM net_worth_by_month
GROUP BY book_id
