-- uses: release_tables
fields AS (
    SELECT id AS food_id, 'name_zh' AS field, lower(name_zh) AS v FROM foods
    UNION ALL SELECT id, 'name_en', lower(name_en) FROM foods
    UNION ALL SELECT id, 'alias', lower(alias) FROM foods
),
result AS (
    SELECT DISTINCT food_id, field, substring(v, i, 3) AS gram
    FROM (SELECT food_id, field, v, unnest(range(1, length(v) - 1)) AS i FROM fields WHERE length(v) >= 3)
)
SELECT * FROM result
