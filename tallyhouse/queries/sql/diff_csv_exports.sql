-- uses: exported_postings, valid_exports
SELECT * EXCLUDE (is_newer), count(*) FILTER (NOT is_newer) AS copies_before, count(*) FILTER (is_newer) AS copies_after
FROM (
    SELECT pair.export_id, previous_export_id, record.* EXCLUDE (export_id), true AS is_newer
    FROM valid_exports AS pair JOIN exported_postings AS record ON record.export_id = pair.export_id
    UNION ALL
    SELECT pair.export_id, previous_export_id, record.* EXCLUDE (export_id), false
    FROM valid_exports AS pair JOIN exported_postings AS record ON record.export_id = previous_export_id)
WHERE previous_export_id IS NOT NULL
GROUP BY ALL
HAVING copies_before <> copies_after
