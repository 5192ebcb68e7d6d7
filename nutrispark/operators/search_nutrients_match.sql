-- uses: release_tables
result AS (
    SELECT id, name, unit FROM nutrients WHERE contains(lower(name), lower('維生素'))
)
SELECT * FROM result
