-- uses: release_tables
result AS (
    SELECT 'categories' AS table_name, count(*) AS row_count FROM categories
    UNION ALL SELECT 'nutrient_categories', count(*) FROM nutrient_categories
    UNION ALL SELECT 'foods', count(*) FROM foods
    UNION ALL SELECT 'nutrients', count(*) FROM nutrients
    UNION ALL SELECT 'food_nutrients', count(*) FROM food_nutrients
)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM result
