-- uses: release_tables
asked AS (
    SELECT DISTINCT request_id, trim(code, (SELECT s FROM sp)) AS code FROM food_requests
    WHERE code IS NOT NULL AND trim(code, (SELECT s FROM sp)) <> ''
),
per_code AS (
    SELECT f.code,
        max(x.value_per_100g) FILTER (WHERE n.name = '熱量') AS energy,
        max(x.value_per_100g) FILTER (WHERE n.name = '粗蛋白') AS protein,
        max(x.value_per_100g) FILTER (WHERE n.name = '粗脂肪') AS fat,
        max(x.value_per_100g) FILTER (WHERE n.name = '總碳水化合物') AS carbohydrate,
        max(x.value_per_100g) FILTER (WHERE n.name = '鈉') AS sodium
    FROM food_nutrients x JOIN foods f ON f.id = x.food_id JOIN nutrients n ON n.id = x.nutrient_id
    GROUP BY f.code
),
result AS (
    SELECT a.request_id, a.code, p.energy, p.protein, p.fat, p.carbohydrate, p.sodium
    FROM asked a LEFT JOIN per_code p ON p.code = a.code
)
SELECT * FROM result
