-- Reference definition of the cleaned feed and the five release tables,
-- written for DuckDB over a view named food_records. Query files that start
-- with "-- uses: release_tables" are appended to this WITH list.
WITH sp AS (
    -- U+0020, U+00A0, U+1680, U+2000-U+200A, U+202F, U+205F, U+3000
    SELECT chr(32) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
        || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
        || chr(8239) || chr(8287) || chr(12288) AS s
),
trimmed AS (
    SELECT
        trim(integration_code, (SELECT s FROM sp)) AS code,
        trim(sample_name, (SELECT s FROM sp)) AS name_zh,
        trim(sample_name_en, (SELECT s FROM sp)) AS name_en,
        trim(food_category, (SELECT s FROM sp)) AS category,
        trim(common_name, (SELECT s FROM sp)) AS alias,
        trim(content_description, (SELECT s FROM sp)) AS description,
        trim(waste_percentage, (SELECT s FROM sp)) AS waste_rate,
        trim(per_unit_weight, (SELECT s FROM sp)) AS serving_size,
        trim(analysis_category, (SELECT s FROM sp)) AS nutrient_category,
        trim(analysis_item, (SELECT s FROM sp)) AS nutrient_name,
        trim(content_unit, (SELECT s FROM sp)) AS unit,
        trim(content_per_100g, (SELECT s FROM sp)) AS value_raw,
        trim(number_of_samples, (SELECT s FROM sp)) AS sample_count,
        trim(standard_deviation, (SELECT s FROM sp)) AS std_deviation
    FROM food_records
),
marks AS (
    SELECT *,
        replace(replace(waste_rate, '%', ''), chr(12288), '') AS waste_text,
        replace(replace(serving_size, '克', ''), chr(12288), '') AS serving_text
    FROM trimmed
),
clean AS (
    SELECT
        code,
        name_zh,
        nullif(name_en, '') AS name_en,
        category,
        nullif(alias, '') AS alias,
        nullif(description, '') AS description,
        CASE WHEN regexp_full_match(waste_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(waste_text AS DOUBLE) END AS waste_rate,
        CASE WHEN regexp_full_match(serving_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(serving_text AS DOUBLE) END AS serving_size,
        replace(nutrient_category, '  ', ' ') AS nutrient_category,
        nutrient_name,
        nullif(unit, '') AS unit,
        value_raw,
        CASE WHEN regexp_full_match(sample_count, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(try_cast(sample_count AS DECIMAL(38, 0)) AS INTEGER) END AS sample_count,
        CASE WHEN regexp_full_match(std_deviation, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(std_deviation AS DOUBLE) END AS std_deviation
    FROM marks
),
categories AS (
    SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS id, name
    FROM (SELECT DISTINCT category AS name FROM clean WHERE category IS NOT NULL)
),
nutrient_categories AS (
    SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS id, name
    FROM (SELECT DISTINCT nutrient_category AS name FROM clean WHERE nutrient_category IS NOT NULL)
),
foods AS (
    SELECT
        CAST(row_number() OVER (ORDER BY f.code NULLS LAST, f.name_zh NULLS LAST, f.name_en NULLS LAST,
            f.category NULLS LAST, f.alias NULLS LAST, f.description NULLS LAST,
            f.waste_rate NULLS LAST, f.serving_size NULLS LAST) AS BIGINT) AS id,
        f.code, f.name_zh, f.name_en, c.id AS category_id, f.alias, f.description, f.waste_rate, f.serving_size
    FROM (SELECT DISTINCT code, name_zh, name_en, category, alias, description, waste_rate, serving_size FROM clean) f
    LEFT JOIN categories c ON c.name = f.category
),
ratio_parts AS (
    SELECT * FROM (VALUES
        (1, '脂肪酸比例-多元不飽和(P)'),
        (2, '脂肪酸比例-單元不飽和(M)'),
        (3, '脂肪酸比例-飽和(S)')
    ) AS t(pos, name)
),
nutrients AS (
    SELECT
        CAST(row_number() OVER (ORDER BY n.nutrient_category NULLS LAST, n.name NULLS LAST, n.unit NULLS LAST) AS BIGINT) AS id,
        g.id AS category_id, n.name, n.unit
    FROM (
        SELECT DISTINCT nutrient_category, nutrient_name AS name, unit
        FROM clean WHERE nutrient_name IS NOT NULL AND nutrient_name <> 'P/M/S'
        UNION ALL
        SELECT p.nutrient_category, r.name, CAST(NULL AS VARCHAR)
        FROM (SELECT DISTINCT nutrient_category FROM clean WHERE nutrient_name = 'P/M/S') p
        JOIN ratio_parts r ON TRUE
    ) n
    LEFT JOIN nutrient_categories g ON g.name = n.nutrient_category
),
scalar_measurements AS (
    SELECT code, nutrient_name AS name,
        CASE WHEN regexp_full_match(value_raw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(value_raw AS DOUBLE) END AS value_per_100g,
        sample_count, std_deviation
    FROM clean WHERE nutrient_name IS NOT NULL AND nutrient_name <> 'P/M/S'
),
ratio_measurements AS (
    SELECT code, r.name,
        CASE WHEN regexp_full_match(trim(split_part(value_raw, '/', r.pos), (SELECT s FROM sp)),
                                    '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(trim(split_part(value_raw, '/', r.pos), (SELECT s FROM sp)) AS DOUBLE) END AS value_per_100g,
        sample_count, std_deviation
    FROM clean JOIN ratio_parts r ON TRUE
    WHERE nutrient_name = 'P/M/S' AND value_raw IS NOT NULL
      AND length(value_raw) - length(replace(value_raw, '/', '')) >= 2
),
scalar_facts AS (
    SELECT f.id AS food_id, n.id AS nutrient_id, m.value_per_100g, m.sample_count, m.std_deviation
    FROM scalar_measurements m JOIN foods f ON f.code = m.code JOIN nutrients n ON n.name = m.name
),
ratio_facts AS (
    SELECT f.id AS food_id, n.id AS nutrient_id, m.value_per_100g, m.sample_count, m.std_deviation
    FROM ratio_measurements m JOIN foods f ON f.code = m.code JOIN nutrients n ON n.name = m.name
),
food_nutrients AS (
    SELECT * FROM scalar_facts UNION ALL SELECT * FROM ratio_facts
)
