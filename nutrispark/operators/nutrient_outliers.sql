-- uses: release_tables
q AS (
    SELECT nutrient_id, quantile_cont(value_per_100g, 0.25) AS q1, quantile_cont(value_per_100g, 0.75) AS q3
    FROM food_nutrients WHERE value_per_100g IS NOT NULL GROUP BY nutrient_id
),
result AS (
    SELECT x.food_id, x.nutrient_id, x.value_per_100g,
        q.q1 - 1.5 * (q.q3 - q.q1) AS low, q.q3 + 1.5 * (q.q3 - q.q1) AS high
    FROM food_nutrients x JOIN q ON q.nutrient_id = x.nutrient_id
)
SELECT * FROM result WHERE value_per_100g < low OR value_per_100g > high
