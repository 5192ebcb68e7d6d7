-- uses: release_tables
raw AS (
    SELECT r.recipe_id, n.name, n.unit,
        sum(x.value_per_100g * (r.grams * (1 - coalesce(f.waste_rate, 0) / 100)) / 100) AS s
    FROM recipe_lines r
    JOIN foods f ON f.name_zh = r.ingredient
    JOIN food_nutrients x ON x.food_id = f.id
    JOIN nutrients n ON n.id = x.nutrient_id
    WHERE n.name IN ('熱量', '粗蛋白', '粗脂肪')
    GROUP BY r.recipe_id, n.name, n.unit
),
result AS (
    SELECT recipe_id, name, sign(s) * floor(abs(s) * 10 + 0.5) / 10 AS value, unit FROM raw
)
SELECT recipe_id, name, CAST(value AS DOUBLE) AS value, unit FROM result
