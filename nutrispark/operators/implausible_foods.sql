-- uses: release_tables
amounts AS (
    SELECT x.food_id,
        avg(x.value_per_100g) FILTER (WHERE n.name = '水分') AS water,
        avg(x.value_per_100g) FILTER (WHERE n.name = '粗蛋白') AS protein,
        avg(x.value_per_100g) FILTER (WHERE n.name = '粗脂肪') AS fat,
        avg(x.value_per_100g) FILTER (WHERE n.name = '灰分') AS ash,
        avg(x.value_per_100g) FILTER (WHERE n.name = '總碳水化合物') AS carbohydrate,
        coalesce(avg(x.value_per_100g) FILTER (WHERE n.name = '酒精'), 0) AS alcohol,
        avg(x.value_per_100g) FILTER (WHERE n.name = '熱量') AS energy
    FROM food_nutrients x JOIN nutrients n ON n.id = x.nutrient_id
    GROUP BY x.food_id
),
checks AS (
    SELECT food_id, 'sum' AS check_name, water + protein + fat + ash + carbohydrate + alcohol AS observed,
        CAST(95 AS DOUBLE) AS low, CAST(105 AS DOUBLE) AS high
    FROM amounts
    UNION ALL
    SELECT food_id, 'energy', energy, 0.8 * (4 * protein + 9 * fat + 4 * carbohydrate + 7 * alcohol),
        1.2 * (4 * protein + 9 * fat + 4 * carbohydrate + 7 * alcohol)
    FROM amounts
)
SELECT food_id, f.code, f.name_zh, check_name, observed, low, high
FROM checks JOIN foods f ON f.id = food_id
WHERE observed < low OR observed > high
