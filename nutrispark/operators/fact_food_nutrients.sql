-- uses: release_tables
result AS (SELECT * FROM food_nutrients)
SELECT * FROM result
