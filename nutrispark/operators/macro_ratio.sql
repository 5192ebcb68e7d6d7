-- uses: release_tables
cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY logged_at DESC) AS rn FROM intake_log
    ) WHERE rn = 1
),
daily AS (
    SELECT c.user_id, CAST(c.eaten_at AS DATE) AS day, n.name AS nutrient, n.unit,
        sum(x.value_per_100g * c.grams / 100) AS total
    FROM cur c
    JOIN foods f ON f.code = c.code
    JOIN food_nutrients x ON x.food_id = f.id
    JOIN nutrients n ON n.id = x.nutrient_id
    WHERE n.name IN ('熱量', '粗蛋白', '粗脂肪', '總碳水化合物', '鈉')
    GROUP BY c.user_id, CAST(c.eaten_at AS DATE), n.name, n.unit
),
per_day AS (
    SELECT user_id, day,
        coalesce(sum(total) FILTER (WHERE nutrient = '粗蛋白'), 0) AS p,
        coalesce(sum(total) FILTER (WHERE nutrient = '粗脂肪'), 0) AS f,
        coalesce(sum(total) FILTER (WHERE nutrient = '總碳水化合物'), 0) AS c
    FROM daily GROUP BY user_id, day
),
result AS (
    SELECT user_id, day,
        CASE WHEN 4 * p + 9 * f + 4 * c <> 0 THEN 400 * p / (4 * p + 9 * f + 4 * c) END AS protein_pct,
        CASE WHEN 4 * p + 9 * f + 4 * c <> 0 THEN 900 * f / (4 * p + 9 * f + 4 * c) END AS fat_pct,
        CASE WHEN 4 * p + 9 * f + 4 * c <> 0 THEN 400 * c / (4 * p + 9 * f + 4 * c) END AS carb_pct
    FROM per_day
)
SELECT * FROM result
