-- uses: validate_csv_exports
SELECT export_id, lag(export_id) OVER in_order AS previous_export_id, lead(export_id) OVER in_order IS NULL AS in_force
FROM csv_exports JOIN validate_csv_exports USING (export_id, book_id)
WHERE valid
WINDOW in_order AS (PARTITION BY book_id ORDER BY exported_at, export_id)
