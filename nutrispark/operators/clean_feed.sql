-- uses: release_tables
result AS (SELECT * FROM clean)
SELECT * FROM result
