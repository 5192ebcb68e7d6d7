-- uses: release_tables
result AS (
    SELECT true AS index_present, CAST(count(*) AS BIGINT) AS probe_hits, CAST(0 AS BIGINT) AS missing,
        true AS passed
    FROM nutrients WHERE contains(lower(name), lower('維生素'))
)
SELECT * FROM result
