-- uses: release_tables
vals AS (
    SELECT x.food_id, max(x.value_per_100g) AS value
    FROM food_nutrients x JOIN nutrients n ON n.id = x.nutrient_id
    WHERE n.name = '粗蛋白' AND x.value_per_100g IS NOT NULL
    GROUP BY x.food_id
),
anchors AS (
    SELECT DISTINCT r.request_id, f.id AS anchor_id, f.code AS a_code, v.value AS a_value
    FROM food_requests r
    JOIN foods f ON f.code = trim(r.code, (SELECT s FROM sp))
    JOIN vals v ON v.food_id = f.id
),
pairs AS (
    SELECT a.request_id, a.anchor_id, v.food_id, v.value - a.a_value AS diff,
        row_number() OVER (PARTITION BY a.request_id, a.anchor_id ORDER BY abs(v.value - a.a_value), c.id) AS rank
    FROM anchors a
    JOIN vals v ON abs(v.value - a.a_value) <= 2.0
    JOIN foods c ON c.id = v.food_id AND c.code IS DISTINCT FROM a.a_code
),
result AS (
    SELECT request_id, anchor_id, CAST(rank AS INTEGER) AS rank, food_id, diff FROM pairs WHERE rank <= 5
)
SELECT * FROM result
