-- uses: release_tables
labels AS (
    SELECT DISTINCT label_id, trim(code, (SELECT s FROM sp)) AS code,
        trim(nutrient, (SELECT s FROM sp)) AS nutrient, declared
    FROM declared_labels
),
measured AS (
    SELECT f.code, n.name AS nutrient, avg(x.value_per_100g) AS measured
    FROM food_nutrients x JOIN foods f ON f.id = x.food_id JOIN nutrients n ON n.id = x.nutrient_id
    WHERE x.value_per_100g IS NOT NULL
    GROUP BY f.code, n.name
),
result AS (
    SELECT l.label_id, l.code, l.nutrient, l.declared, m.measured, l.declared - m.measured AS diff,
        CASE WHEN l.declared IS NULL OR m.measured IS NULL THEN 'unknown'
             WHEN abs(l.declared - m.measured) <= 0.2 * abs(m.measured) THEN 'pass'
             ELSE 'fail' END AS status
    FROM labels l LEFT JOIN measured m ON m.code = l.code AND m.nutrient = l.nutrient
)
SELECT * FROM result
