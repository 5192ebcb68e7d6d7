-- uses: release_tables
result AS (
    SELECT code, name_zh, nullif(name_en, '') AS name_en, category, nullif(alias, '') AS alias,
        nullif(description, '') AS description, waste_rate, serving_size, nutrient_category,
        nutrient_name, nullif(unit, '') AS unit, value_raw, sample_count, std_deviation
    FROM trimmed
)
SELECT * FROM result
