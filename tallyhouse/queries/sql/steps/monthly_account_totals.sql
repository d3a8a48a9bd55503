-- uses: rebuild_derived_tables
SELECT * FROM rebuild_derived_tables
