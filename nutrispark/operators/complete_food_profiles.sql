-- uses: release_tables
measured AS (
    SELECT food_id, nutrient_id, category_id, max(value_per_100g) AS value
    FROM food_nutrients JOIN foods f ON f.id = food_id
    WHERE value_per_100g IS NOT NULL
    GROUP BY ALL
),
of_category AS (SELECT category_id, nutrient_id, median(value) AS value FROM measured GROUP BY ALL),
of_all AS (SELECT nutrient_id, median(value) AS value FROM measured GROUP BY ALL)
SELECT f.id AS food_id, n.id AS nutrient_id, coalesce(m.value, c.value, a.value) AS value,
    CASE WHEN m.value IS NOT NULL THEN 'measured' WHEN c.value IS NOT NULL THEN 'category'
         WHEN a.value IS NOT NULL THEN 'all' ELSE 'none' END AS source
FROM foods f CROSS JOIN nutrients n
LEFT JOIN measured m ON m.food_id = f.id AND m.nutrient_id = n.id
LEFT JOIN of_category c ON c.category_id = f.category_id AND c.nutrient_id = n.id
LEFT JOIN of_all a ON a.nutrient_id = n.id
