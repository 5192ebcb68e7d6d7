-- uses: release_tables
c AS (
    SELECT (SELECT count(*) FROM foods) AS foods,
        (SELECT count(DISTINCT x.food_id) FROM food_nutrients x JOIN nutrients n ON n.id = x.nutrient_id
         WHERE n.name = '熱量' AND x.value_per_100g IS NOT NULL) AS foods_with_energy
),
result AS (
    SELECT CAST(foods AS BIGINT) AS foods, CAST(foods_with_energy AS BIGINT) AS foods_with_energy,
        CASE WHEN foods = 0 THEN 0.0 ELSE (foods - foods_with_energy) * 100.0 / foods END AS missing_pct
    FROM c
)
SELECT foods, foods_with_energy, CAST(missing_pct AS DOUBLE) AS missing_pct, missing_pct < 10 AS passed FROM result
