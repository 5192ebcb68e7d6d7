-- uses: release_tables
result AS (SELECT nutrient_category FROM clean)
SELECT * FROM result
