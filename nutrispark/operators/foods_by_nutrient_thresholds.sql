-- uses: release_tables
pivoted AS (
    SELECT x.food_id,
        max(CASE WHEN n.name = '粗蛋白' THEN x.value_per_100g END) AS protein,
        max(CASE WHEN n.name = '粗脂肪' THEN x.value_per_100g END) AS fat
    FROM food_nutrients x JOIN nutrients n ON n.id = x.nutrient_id
    WHERE n.name IN ('粗蛋白', '粗脂肪')
    GROUP BY x.food_id
),
result AS (
    SELECT f.name_zh, c.name AS category, p.protein, p.fat, p.food_id
    FROM pivoted p JOIN foods f ON f.id = p.food_id JOIN categories c ON c.id = f.category_id
    WHERE p.protein > 20 AND p.fat < 5
    ORDER BY p.protein DESC, p.food_id
    LIMIT 10
)
SELECT name_zh, category, protein, fat FROM result ORDER BY protein DESC, food_id
