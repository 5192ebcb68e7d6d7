-- uses: release_tables
usable AS (
    SELECT food_id, nutrient_id, value_per_100g AS x, CAST(sample_count AS BIGINT) AS n,
        CASE WHEN sample_count = 1 THEN 0 ELSE std_deviation END AS s
    FROM food_nutrients
    WHERE value_per_100g IS NOT NULL AND (sample_count = 1 OR (sample_count > 1 AND std_deviation >= 0))
),
means AS (
    SELECT food_id, nutrient_id, count(*) AS measurements, CAST(sum(n) AS BIGINT) AS samples, sum(n * x) / sum(n) AS m
    FROM usable GROUP BY food_id, nutrient_id
),
spread AS (
    SELECT u.food_id, u.nutrient_id, any_value(measurements) AS measurements, any_value(samples) AS samples,
        any_value(m) AS m, sum((n - 1) * s * s + n * (x - m) * (x - m)) AS squares
    FROM usable u JOIN means t ON t.food_id = u.food_id AND t.nutrient_id = u.nutrient_id
    GROUP BY u.food_id, u.nutrient_id
)
SELECT food_id, nutrient_id, measurements, samples, m AS mean_value,
    CASE WHEN samples > 1 THEN
        CASE WHEN sqrt(squares / (samples - 1)) < 1e-6 * abs(m) THEN 0 ELSE sqrt(squares / (samples - 1)) END
    END AS pooled_sd
FROM spread
