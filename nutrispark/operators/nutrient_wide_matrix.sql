-- uses: release_tables
per_name AS (
    SELECT x.food_id, n.name, max(x.value_per_100g) AS v
    FROM food_nutrients x JOIN nutrients n ON n.id = x.nutrient_id
    WHERE x.value_per_100g IS NOT NULL
    GROUP BY x.food_id, n.name
),
result AS (
    SELECT p.food_id, f.code, f.name_zh, map_from_entries(list(struct_pack(k := p.name, v := p.v))) AS nutrients
    FROM per_name p JOIN foods f ON f.id = p.food_id
    GROUP BY p.food_id, f.code, f.name_zh
)
SELECT * FROM result
