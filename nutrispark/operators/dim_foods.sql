-- uses: release_tables
result AS (SELECT * FROM foods)
SELECT * FROM result
