-- uses: release_tables
result AS (
    SELECT name, unit, id FROM nutrients
    WHERE contains(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '維生素')
)
SELECT name, unit FROM result ORDER BY name, id
