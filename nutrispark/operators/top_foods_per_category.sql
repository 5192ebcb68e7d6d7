-- uses: release_tables
per_food AS (
    SELECT x.food_id, max(x.value_per_100g) AS value
    FROM food_nutrients x JOIN nutrients n ON n.id = x.nutrient_id
    WHERE n.name = '粗蛋白' AND x.value_per_100g IS NOT NULL
    GROUP BY x.food_id
),
ranked AS (
    SELECT c.name AS category, f.category_id, p.food_id, f.name_zh, p.value,
        row_number() OVER (PARTITION BY f.category_id ORDER BY p.value DESC, p.food_id) AS rank
    FROM per_food p JOIN foods f ON f.id = p.food_id JOIN categories c ON c.id = f.category_id
),
result AS (
    SELECT category, CAST(rank AS INTEGER) AS rank, food_id, name_zh, value FROM ranked WHERE rank <= 3
)
SELECT * FROM result
