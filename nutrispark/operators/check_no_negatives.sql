-- uses: release_tables
result AS (SELECT CAST(count(*) FILTER (WHERE value_per_100g < 0) AS BIGINT) AS negatives FROM food_nutrients)
SELECT negatives, negatives = 0 AS passed FROM result
