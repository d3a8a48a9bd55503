-- uses: export_fields, validate_csv_exports
SELECT export_id, book_id, try_cast(replace(field[1], '/', '-') AS DATE) AS xtn_date, field[2] AS checknum,
       field[3] AS note, field[4] AS account, field[5] AS commodity, try_cast(field[6] AS DECIMAL(18, 2)) AS amount,
       field[7] AS cleared, field[8] AS tags
FROM export_fields
WHERE export_id IN (SELECT export_id FROM validate_csv_exports WHERE valid)
