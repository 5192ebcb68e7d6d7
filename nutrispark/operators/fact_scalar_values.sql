-- uses: release_tables
result AS (SELECT * FROM scalar_facts)
SELECT * FROM result
