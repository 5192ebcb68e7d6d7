-- uses: release_tables
result AS (
    SELECT r.name, EXISTS (SELECT 1 FROM nutrients n WHERE n.name = r.name) AS passed, r.pos
    FROM ratio_parts r
)
SELECT name, passed FROM result ORDER BY pos
