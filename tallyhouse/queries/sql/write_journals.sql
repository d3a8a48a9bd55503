-- uses: infer_elided_amounts
SELECT txn_id, book_id, row_number() OVER (PARTITION BY book_id ORDER BY xtn_date, txn_id) AS entry_no,
       replace(xtn_date::VARCHAR, '-', '/') || ' * ' || note
           || string_agg(chr(10) || '    ' || account || '    ' || if(inferred, '', '$' || amount),
               '' ORDER BY posting_idx)
           AS entry_text
FROM infer_elided_amounts
WHERE xtn_date IS NOT NULL AND trim(note, ' ') <> '' AND NOT regexp_matches(note, '[\x00-\x1f]')
GROUP BY txn_id, book_id, xtn_date, note
HAVING bool_and(coalesce(commodity = '$' AND NOT regexp_matches(account, '^$|^ | $|  |[\x00-\x1f]'), false))
