-- uses: release_tables
result AS (
    SELECT c.name AS category, n.name AS nutrient, n.unit,
        CAST(count(DISTINCT x.food_id) AS BIGINT) AS foods, avg(x.value_per_100g) AS mean_value,
        min(x.value_per_100g) AS min_value, max(x.value_per_100g) AS max_value
    FROM food_nutrients x
    JOIN foods f ON f.id = x.food_id
    JOIN categories c ON c.id = f.category_id
    JOIN nutrients n ON n.id = x.nutrient_id
    WHERE x.value_per_100g IS NOT NULL
    GROUP BY c.name, n.name, n.unit
)
SELECT * FROM result
