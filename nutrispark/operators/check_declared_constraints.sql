-- uses: release_tables
v AS (
    SELECT 'foods_code_not_null' AS constraint_name, count(*) FILTER (WHERE code IS NULL) AS violations FROM foods
    UNION ALL SELECT 'foods_name_zh_not_null', count(*) FILTER (WHERE name_zh IS NULL) FROM foods
    UNION ALL SELECT 'categories_name_not_null', count(*) FILTER (WHERE name IS NULL) FROM categories
    UNION ALL SELECT 'nutrient_categories_name_not_null', count(*) FILTER (WHERE name IS NULL) FROM nutrient_categories
    UNION ALL SELECT 'nutrients_name_not_null', count(*) FILTER (WHERE name IS NULL) FROM nutrients
    UNION ALL SELECT 'foods_code_unique', count(*) FROM
        (SELECT code FROM foods WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2)
    UNION ALL SELECT 'categories_name_unique', count(*) FROM
        (SELECT name FROM categories WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2)
    UNION ALL SELECT 'nutrient_categories_name_unique', count(*) FROM
        (SELECT name FROM nutrient_categories WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2)
    UNION ALL SELECT 'food_nutrients_key_unique', count(*) FROM
        (SELECT food_id, nutrient_id FROM food_nutrients WHERE food_id IS NOT NULL AND nutrient_id IS NOT NULL
         GROUP BY food_id, nutrient_id HAVING count(*) >= 2)
),
result AS (SELECT constraint_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v)
SELECT * FROM result
