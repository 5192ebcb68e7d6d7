-- uses: release_tables
result AS (SELECT * FROM nutrient_categories)
SELECT * FROM result
