-- uses: release_tables
result AS (
    SELECT code, name_zh, name_en, category, alias, description, waste_rate, serving_size,
        nutrient_category, nutrient_name, unit, value_raw, sample_count, std_deviation
    FROM trimmed
)
SELECT * FROM result
