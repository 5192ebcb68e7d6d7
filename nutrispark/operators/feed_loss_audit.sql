-- uses: release_tables
result AS (
    SELECT 'null_code' AS reason, count(*) FILTER (WHERE code IS NULL) AS row_count FROM clean
    UNION ALL SELECT 'null_nutrient_name', count(*) FILTER (WHERE nutrient_name IS NULL) FROM clean
    UNION ALL SELECT 'malformed_ratio', count(*) FILTER (WHERE nutrient_name = 'P/M/S'
        AND (value_raw IS NULL OR length(value_raw) - length(replace(value_raw, '/', '')) < 2)) FROM clean
    UNION ALL SELECT 'unparsed_value', count(*) FILTER (WHERE nutrient_name IS NOT NULL AND nutrient_name <> 'P/M/S'
        AND value_raw IS NOT NULL AND value_raw <> ''
        AND NOT regexp_full_match(value_raw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) FROM clean
    UNION ALL SELECT 'empty_value', count(*) FILTER (WHERE value_raw IS NULL OR value_raw = '') FROM clean
)
SELECT reason, CAST(row_count AS BIGINT) AS row_count FROM result
