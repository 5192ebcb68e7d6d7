-- uses: release_tables
named AS (SELECT id AS nutrient_id, lower(name) AS v FROM nutrients),
result AS (
    SELECT DISTINCT nutrient_id, substring(v, i, 3) AS gram
    FROM (SELECT nutrient_id, v, unnest(range(1, length(v) - 1)) AS i FROM named WHERE length(v) >= 3)
)
SELECT * FROM result
