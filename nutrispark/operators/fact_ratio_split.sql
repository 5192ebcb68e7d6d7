-- uses: release_tables
result AS (SELECT * FROM ratio_facts)
SELECT * FROM result
