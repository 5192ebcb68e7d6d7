-- uses: release_tables
lookups AS (
    SELECT 'foods' AS table_name, 'category_id' AS column_name, CAST(category_id AS VARCHAR) AS value FROM foods
    UNION ALL SELECT 'foods', 'name_zh', name_zh FROM foods
    UNION ALL SELECT 'foods', 'code', code FROM foods
    UNION ALL SELECT 'nutrients', 'category_id', CAST(category_id AS VARCHAR) FROM nutrients
    UNION ALL SELECT 'nutrients', 'name', name FROM nutrients
    UNION ALL SELECT 'food_nutrients', 'food_id', CAST(food_id AS VARCHAR) FROM food_nutrients
    UNION ALL SELECT 'food_nutrients', 'nutrient_id', CAST(nutrient_id AS VARCHAR) FROM food_nutrients
)
SELECT table_name, column_name, count(DISTINCT value) AS key_count, count(value) AS row_count
FROM lookups GROUP BY table_name, column_name
