-- uses: release_tables
terms AS (
    SELECT term_id, term, lower(term) AS lterm FROM search_terms
    WHERE term IS NOT NULL AND length(term) > 0
),
result AS (
    SELECT DISTINCT t.term_id, f.id AS food_id
    FROM terms t JOIN foods f ON
        CASE WHEN length(t.term) < 3 THEN contains(lower(f.name_zh), t.lterm)
             ELSE coalesce(contains(lower(f.name_zh), t.lterm), false)
               OR coalesce(contains(lower(f.name_en), t.lterm), false)
               OR coalesce(contains(lower(f.alias), t.lterm), false) END
)
SELECT * FROM result
