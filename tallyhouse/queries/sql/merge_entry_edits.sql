-- uses: entry_versions
SELECT * EXCLUDE (edited) FROM entry_versions WHERE edited
