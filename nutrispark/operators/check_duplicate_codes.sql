-- uses: release_tables
result AS (
    SELECT CAST(count(*) AS BIGINT) AS duplicate_codes
    FROM (SELECT code FROM foods GROUP BY code HAVING count(*) >= 2)
)
SELECT duplicate_codes, duplicate_codes = 0 AS passed FROM result
