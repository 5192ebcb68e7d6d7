-- uses: release_tables
result AS (
    SELECT f.name_zh, f.code, f.id FROM foods f
    WHERE f.category_id IN (SELECT id FROM categories WHERE name = '肉類')
    ORDER BY f.code, f.id LIMIT 10
)
SELECT name_zh, code FROM result
