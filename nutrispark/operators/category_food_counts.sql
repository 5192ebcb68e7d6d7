-- uses: release_tables
result AS (
    SELECT c.name, CAST(count(f.id) AS BIGINT) AS food_count
    FROM categories c LEFT JOIN foods f ON f.category_id = c.id
    GROUP BY c.id, c.name
)
SELECT * FROM result ORDER BY food_count DESC, name
