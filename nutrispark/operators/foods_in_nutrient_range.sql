-- uses: release_tables
per_food AS (
    SELECT x.food_id, max(x.value_per_100g) AS value
    FROM food_nutrients x JOIN nutrients n ON n.id = x.nutrient_id
    WHERE n.name = '鈉' AND x.value_per_100g IS NOT NULL
    GROUP BY x.food_id
),
result AS (
    SELECT p.food_id, f.code, f.name_zh, c.name AS category, p.value
    FROM per_food p JOIN foods f ON f.id = p.food_id LEFT JOIN categories c ON c.id = f.category_id
    WHERE p.value < 120
)
SELECT * FROM result
