-- uses: release_tables
result AS (SELECT code, waste_rate, serving_size FROM clean)
SELECT * FROM result
