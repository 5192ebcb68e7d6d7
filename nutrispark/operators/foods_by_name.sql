-- uses: release_tables
result AS (
    SELECT f.code, f.name_zh, f.name_en, c.name AS category
    FROM foods f JOIN categories c ON c.id = f.category_id
    WHERE contains(translate(f.name_zh, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '雞胸肉')
    ORDER BY f.code, f.id
    LIMIT 20
)
SELECT * FROM result
