-- uses: release_tables
result AS (
    SELECT entry_id, user_id, eaten_at, logged_at, code, grams, meal_slot FROM (
        SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY logged_at DESC) AS rn FROM intake_log
    ) WHERE rn = 1
)
SELECT * FROM result
