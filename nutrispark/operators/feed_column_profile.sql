-- uses: release_tables
raw_long AS (
    UNPIVOT (SELECT * FROM food_records) ON COLUMNS(*) INTO NAME field VALUE raw
),
fields AS (
    SELECT * FROM (VALUES ('food_category'), ('integration_code'), ('sample_name'), ('sample_name_en'),
        ('common_name'), ('content_description'), ('waste_percentage'), ('per_unit_weight'),
        ('analysis_category'), ('analysis_item'), ('content_unit'), ('content_per_100g'),
        ('number_of_samples'), ('standard_deviation')) AS t(field)
),
per_field AS (
    SELECT field,
        count(*) FILTER (WHERE trim(raw, (SELECT s FROM sp)) = '') AS blank_count,
        count(*) FILTER (WHERE trim(raw, (SELECT s FROM sp)) <> raw) AS padded_count,
        count(DISTINCT trim(raw, (SELECT s FROM sp))) AS distinct_count,
        count(raw) AS non_null
    FROM raw_long GROUP BY field
),
result AS (
    SELECT f.field,
        CAST((SELECT count(*) FROM food_records) - coalesce(p.non_null, 0) AS BIGINT) AS null_count,
        CAST(coalesce(p.blank_count, 0) AS BIGINT) AS blank_count,
        CAST(coalesce(p.padded_count, 0) AS BIGINT) AS padded_count,
        CAST(coalesce(p.distinct_count, 0) AS BIGINT) AS distinct_count
    FROM fields f LEFT JOIN per_field p ON p.field = f.field
)
SELECT * FROM result
