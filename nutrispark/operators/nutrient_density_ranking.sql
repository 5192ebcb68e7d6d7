-- uses: release_tables
amounts AS (
    SELECT food_id, nutrient_id, max(value_per_100g) AS amount
    FROM food_nutrients WHERE value_per_100g IS NOT NULL GROUP BY food_id, nutrient_id
),
energy AS (
    SELECT a.food_id, max(a.amount) AS kcal
    FROM amounts a JOIN nutrients n ON n.id = a.nutrient_id
    WHERE n.name = '熱量' GROUP BY a.food_id HAVING max(a.amount) > 0
),
density AS (
    SELECT c.name AS category, a.nutrient_id, n.name AS nutrient, n.unit, a.food_id, f.name_zh,
        100 * a.amount / e.kcal AS per_100kcal
    FROM amounts a
    JOIN energy e ON e.food_id = a.food_id
    JOIN nutrients n ON n.id = a.nutrient_id
    JOIN foods f ON f.id = a.food_id
    JOIN categories c ON c.id = f.category_id
    WHERE n.name <> '熱量' AND NOT starts_with(n.name, '脂肪酸比例')
)
SELECT category, nutrient_id, nutrient, unit,
    CAST(row_number() OVER (PARTITION BY category, nutrient_id ORDER BY per_100kcal DESC, food_id) AS INTEGER) AS rank,
    food_id, name_zh, per_100kcal
FROM density
