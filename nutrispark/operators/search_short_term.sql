-- uses: release_tables
result AS (
    SELECT id, code, name_zh FROM foods WHERE contains(lower(name_zh), lower('蛋'))
)
SELECT * FROM result
