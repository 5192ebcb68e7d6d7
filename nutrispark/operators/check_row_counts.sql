-- uses: release_tables
result AS (
    SELECT 'foods' AS check_name, CAST(count(*) AS BIGINT) AS observed, count(*) > 2000 AS passed FROM foods
    UNION ALL SELECT 'categories', count(*), count(*) = 18 FROM categories
    UNION ALL SELECT 'nutrient_categories', count(*), count(*) = 11 FROM nutrient_categories
    UNION ALL SELECT 'nutrients', count(*), count(*) > 100 FROM nutrients
)
SELECT * FROM result
