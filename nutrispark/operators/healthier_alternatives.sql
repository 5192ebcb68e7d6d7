-- uses: release_tables
vals AS (
    SELECT x.food_id,
        max(x.value_per_100g) FILTER (WHERE n.name = '粗蛋白') AS protein,
        max(x.value_per_100g) FILTER (WHERE n.name = '粗脂肪') AS fat
    FROM food_nutrients x JOIN nutrients n ON n.id = x.nutrient_id
    WHERE n.name IN ('粗蛋白', '粗脂肪') AND x.value_per_100g IS NOT NULL
    GROUP BY x.food_id
    HAVING protein IS NOT NULL AND fat IS NOT NULL
),
anchors AS (
    SELECT DISTINCT r.request_id, f.id AS anchor_id, f.code AS a_code, v.protein AS a_protein, v.fat AS a_fat
    FROM food_requests r
    JOIN foods f ON f.code = trim(r.code, (SELECT s FROM sp))
    JOIN vals v ON v.food_id = f.id
),
pairs AS (
    SELECT a.request_id, a.anchor_id, v.food_id, v.protein, v.fat,
        row_number() OVER (PARTITION BY a.request_id, a.anchor_id
                           ORDER BY v.fat, abs(v.protein - a.a_protein), v.food_id) AS rank
    FROM anchors a
    JOIN vals v ON abs(v.protein - a.a_protein) <= 2.0 AND v.fat < a.a_fat
    JOIN foods c ON c.id = v.food_id AND c.code IS DISTINCT FROM a.a_code
),
result AS (
    SELECT request_id, anchor_id, CAST(rank AS INTEGER) AS rank, food_id, protein, fat FROM pairs WHERE rank <= 5
)
SELECT * FROM result
