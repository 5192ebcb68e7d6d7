-- uses: release_tables
methods AS (
    SELECT id AS food_id,
        CASE WHEN contains(name_zh, '水煮') OR coalesce(contains(description, '水煮'), false) THEN '水煮'
             WHEN contains(name_zh, '清蒸') OR coalesce(contains(description, '清蒸'), false) THEN '清蒸'
             WHEN contains(name_zh, '油炸') OR coalesce(contains(description, '油炸'), false) THEN '油炸'
             WHEN contains(name_zh, '烘烤') OR coalesce(contains(description, '烘烤'), false) THEN '烘烤'
             WHEN contains(name_zh, '乾燥') OR coalesce(contains(description, '乾燥'), false) THEN '乾燥'
             WHEN contains(name_zh, '生') OR coalesce(contains(description, '生'), false) THEN '生'
        END AS method
    FROM foods
),
stats AS (
    SELECT m.method, n.name AS nutrient, avg(x.value_per_100g) AS mean_value,
        CAST(count(DISTINCT x.food_id) AS BIGINT) AS foods
    FROM food_nutrients x JOIN nutrients n ON n.id = x.nutrient_id JOIN methods m ON m.food_id = x.food_id
    WHERE m.method IS NOT NULL AND x.value_per_100g IS NOT NULL
      AND n.name IN ('熱量', '粗蛋白', '粗脂肪', '維生素C')
    GROUP BY m.method, n.name
),
result AS (
    SELECT s.method, s.nutrient, s.mean_value, s.foods, s.mean_value - b.mean_value AS delta
    FROM stats s LEFT JOIN stats b ON b.method = '生' AND b.nutrient = s.nutrient
)
SELECT * FROM result
