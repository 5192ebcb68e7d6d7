-- uses: release_tables
wanted AS (SELECT name_zh FROM foods WHERE id = 1),
result AS (
    SELECT n.name, x.value_per_100g, n.unit, x.nutrient_id
    FROM food_nutrients x
    JOIN foods f ON f.id = x.food_id
    JOIN nutrients n ON n.id = x.nutrient_id
    WHERE f.name_zh IN (SELECT name_zh FROM wanted)
)
SELECT name, value_per_100g, unit FROM result ORDER BY nutrient_id
