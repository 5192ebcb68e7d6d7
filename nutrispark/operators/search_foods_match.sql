-- uses: release_tables
result AS (
    SELECT id, code, name_zh, name_en, alias FROM foods
    WHERE contains(lower(name_zh), lower('雞胸肉'))
       OR contains(lower(name_en), lower('雞胸肉'))
       OR contains(lower(alias), lower('雞胸肉'))
)
SELECT * FROM result
