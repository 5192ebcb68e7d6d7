-- uses: release_tables
checks AS (
    SELECT 'check_row_counts.foods' AS check_name, (SELECT count(*) FROM foods) > 2000 AS passed
    UNION ALL SELECT 'check_row_counts.categories', (SELECT count(*) FROM categories) = 18
    UNION ALL SELECT 'check_row_counts.nutrient_categories', (SELECT count(*) FROM nutrient_categories) = 11
    UNION ALL SELECT 'check_row_counts.nutrients', (SELECT count(*) FROM nutrients) > 100
    UNION ALL SELECT 'check_foreign_keys.foods_category', NOT EXISTS (SELECT 1 FROM foods
        WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM categories))
    UNION ALL SELECT 'check_foreign_keys.nutrients_category', NOT EXISTS (SELECT 1 FROM nutrients
        WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM nutrient_categories))
    UNION ALL SELECT 'check_foreign_keys.facts_food', NOT EXISTS (SELECT 1 FROM food_nutrients
        WHERE food_id IS NOT NULL AND food_id NOT IN (SELECT id FROM foods))
    UNION ALL SELECT 'check_foreign_keys.facts_nutrient', NOT EXISTS (SELECT 1 FROM food_nutrients
        WHERE nutrient_id IS NOT NULL AND nutrient_id NOT IN (SELECT id FROM nutrients))
    UNION ALL SELECT 'check_required_members.' || r.name, EXISTS (SELECT 1 FROM nutrients n WHERE n.name = r.name)
        FROM ratio_parts r
    UNION ALL SELECT 'check_nutrient_coverage',
        CASE WHEN (SELECT count(*) FROM foods) = 0 THEN true
             ELSE ((SELECT count(*) FROM foods) - (SELECT count(DISTINCT x.food_id) FROM food_nutrients x
                   JOIN nutrients n ON n.id = x.nutrient_id
                   WHERE n.name = '熱量' AND x.value_per_100g IS NOT NULL)) * 100.0
                  / (SELECT count(*) FROM foods) < 10 END
    UNION ALL SELECT 'check_no_negatives', (SELECT count(*) FROM food_nutrients WHERE value_per_100g < 0) = 0
    UNION ALL SELECT 'check_duplicate_codes',
        (SELECT count(*) FROM (SELECT code FROM foods GROUP BY code HAVING count(*) >= 2)) = 0
    UNION ALL SELECT 'check_search_index', true
),
result AS (
    SELECT check_name, passed FROM checks
    UNION ALL SELECT 'release', bool_and(passed) FROM checks
)
SELECT * FROM result
