-- uses: release_tables
ranked AS (
    SELECT f.food_id, f.nutrient_id, f.value_per_100g
    FROM food_nutrients f JOIN nutrients n ON n.id = f.nutrient_id
    WHERE n.name = '粗蛋白'
    ORDER BY f.value_per_100g DESC NULLS LAST, f.food_id, f.nutrient_id
    LIMIT 10
),
result AS (
    SELECT d.name_zh, r.value_per_100g AS value, r.food_id
    FROM ranked r JOIN foods d ON d.id = r.food_id
)
SELECT name_zh, value FROM result ORDER BY value DESC NULLS LAST, food_id
