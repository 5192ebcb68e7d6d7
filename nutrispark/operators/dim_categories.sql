-- uses: release_tables
result AS (SELECT * FROM categories)
SELECT * FROM result
