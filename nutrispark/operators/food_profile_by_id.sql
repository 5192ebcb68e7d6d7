-- uses: release_tables
result AS (
    SELECT n.name, x.value_per_100g, n.unit
    FROM food_nutrients x JOIN nutrients n ON n.id = x.nutrient_id
    WHERE x.food_id = 1
)
SELECT * FROM result
