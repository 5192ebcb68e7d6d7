-- uses: release_tables
result AS (SELECT * FROM nutrients)
SELECT * FROM result
