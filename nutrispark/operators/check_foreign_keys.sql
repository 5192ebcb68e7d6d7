-- uses: release_tables
o AS (
    SELECT 'foods_category' AS check_name, count(*) AS orphans FROM foods
    WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories)
    UNION ALL SELECT 'nutrients_category', count(*) FROM nutrients
    WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM nutrient_categories)
    UNION ALL SELECT 'facts_food', count(*) FROM food_nutrients
    WHERE food_id IS NOT NULL AND food_id NOT IN (SELECT id FROM foods)
    UNION ALL SELECT 'facts_nutrient', count(*) FROM food_nutrients
    WHERE nutrient_id IS NOT NULL AND nutrient_id NOT IN (SELECT id FROM nutrients)
),
result AS (SELECT check_name, CAST(orphans AS BIGINT) AS orphans, orphans = 0 AS passed FROM o)
SELECT * FROM result
