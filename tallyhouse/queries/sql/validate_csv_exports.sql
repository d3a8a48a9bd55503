-- uses: export_fields
WITH checked AS (
    SELECT export_id, count(*) AS records,
           bool_or(NOT regexp_full_match(field[1], '\d{4}/\d\d/\d\d') OR field[1] < '0001'
                   OR field[1] IS NOT NULL AND try_cast(replace(field[1], '/', '-') AS DATE) IS NULL) AS bad_date,
           bool_or(NOT regexp_full_match(field[6], '-?\d+(\.\d+)?')
                   OR length(ltrim(split_part(field[6], '.', 1), '-0')) > 16
                   OR length(rtrim(split_part(field[6], '.', 2), '0')) > 2) AS bad_amount,
           bool_or(length(field[7]) > 1) AS bad_cleared
    FROM export_fields
    GROUP BY export_id
), faults AS (
    SELECT *, CASE WHEN coalesce(body, '') = '' THEN 'empty' WHEN records IS NULL THEN 'syntax'
                   WHEN bad_date THEN 'date' WHEN bad_amount THEN 'amount' WHEN bad_cleared THEN 'cleared' END AS fault
    FROM csv_exports LEFT JOIN checked USING (export_id)
)
SELECT export_id, book_id, fault IS NULL AS valid, fault, if(fault IS NULL, records, NULL) AS record_count FROM faults
