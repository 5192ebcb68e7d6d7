"""Cleaning: raw feed rows to typed, trimmed rows, never dropping a row.

Each step is a projection, so the whole cleaning pass is one narrow stage that
fuses with the scan; no step shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrispark.functions.text import (
    NUMBER_PATTERN,
    blank_to_null,
    halve_double_spaces,
    parse_double,
    parse_int_rounded,
    strip_chars,
    utrim,
)
from nutrispark.schema import (
    BLANK_TO_NULL_COLUMNS,
    CLEAN_ORDER,
    FEED_FIELDS,
    RATIO_NUTRIENT,
    RAW_COLUMNS,
    SERVING_SIZE_MARKS,
    WASTE_RATE_MARKS,
)


def _trimmed(raw: str) -> Column:
    return utrim(F.col(raw))


def rename_trim(feed: DataFrame) -> DataFrame:
    """Rename the 14 raw fields to English names and trim Unicode spaces.

    Null stays null and an all-space value becomes empty.
    """
    by_clean = {clean: raw for _, raw, clean in FEED_FIELDS}
    return feed.select(*[_trimmed(by_clean[c]).alias(c) for c in CLEAN_ORDER])


def blank_optional_to_null(feed: DataFrame) -> DataFrame:
    """As :func:`rename_trim`, with blank optional text fields set to null."""
    by_clean = {clean: raw for _, raw, clean in FEED_FIELDS}
    cols = []
    for c in CLEAN_ORDER:
        expr = blank_to_null(by_clean[c]) if c in BLANK_TO_NULL_COLUMNS else _trimmed(by_clean[c])
        cols.append(expr.alias(c))
    return feed.select(*cols)


def waste_rate_expr(raw: str = "waste_percentage") -> Column:
    """Waste rate in percent: trimmed, every ``%`` and U+3000 removed, parsed."""
    return parse_double(strip_chars(_trimmed(raw), WASTE_RATE_MARKS))


def serving_size_expr(raw: str = "per_unit_weight") -> Column:
    """Unit weight in grams: trimmed, every ``克`` and U+3000 removed, parsed."""
    return parse_double(strip_chars(_trimmed(raw), SERVING_SIZE_MARKS))


def unit_numbers(feed: DataFrame) -> DataFrame:
    """Code with parsed waste rate and unit weight; no range check."""
    return feed.select(
        _trimmed("integration_code").alias("code"),
        waste_rate_expr().alias("waste_rate"),
        serving_size_expr().alias("serving_size"),
    )


def lenient_numbers(feed: DataFrame) -> DataFrame:
    """Code with sample count (int, halves away from zero) and deviation."""
    return feed.select(
        _trimmed("integration_code").alias("code"),
        parse_int_rounded(_trimmed("number_of_samples")).alias("sample_count"),
        parse_double(_trimmed("standard_deviation")).alias("std_deviation"),
    )


def double_spaces(feed: DataFrame) -> DataFrame:
    """Nutrient group with each pair of spaces halved, after trimming."""
    return feed.select(
        halve_double_spaces(_trimmed("analysis_category")).alias("nutrient_category")
    )


def clean_feed(feed: DataFrame) -> DataFrame:
    """The full cleaning pass in one projection: typed columns, no row dropped."""
    return feed.select(
        _trimmed("integration_code").alias("code"),
        _trimmed("sample_name").alias("name_zh"),
        blank_to_null("sample_name_en").alias("name_en"),
        _trimmed("food_category").alias("category"),
        blank_to_null("common_name").alias("alias"),
        blank_to_null("content_description").alias("description"),
        waste_rate_expr().alias("waste_rate"),
        serving_size_expr().alias("serving_size"),
        halve_double_spaces(_trimmed("analysis_category")).alias("nutrient_category"),
        _trimmed("analysis_item").alias("nutrient_name"),
        blank_to_null("content_unit").alias("unit"),
        _trimmed("content_per_100g").alias("value_raw"),
        parse_int_rounded(_trimmed("number_of_samples")).alias("sample_count"),
        parse_double(_trimmed("standard_deviation")).alias("std_deviation"),
    )


def column_profile(feed: DataFrame) -> DataFrame:
    """Per raw field: nulls, blanks, padded values and distinct trimmed values.

    The feed is unpivoted to (field, value) and aggregated per distinct
    trimmed value first; that aggregation combines map-side, so a value
    repeated on most rows shrinks before the shuffle. A second, tiny
    aggregation folds the values into one row per field.
    """
    long = feed.select(*RAW_COLUMNS).unpivot([], RAW_COLUMNS, "field", "raw")
    raw = F.col("raw")
    per_value = long.groupBy("field", utrim(raw).alias("trimmed")).agg(
        F.count_if(raw.isNull()).alias("nulls"),
        F.count_if(raw.isNotNull() & (utrim(raw) == F.lit(""))).alias("blanks"),
        F.count_if(raw.isNotNull() & (utrim(raw) != raw)).alias("padded"),
    )
    per_field = per_value.groupBy("field").agg(
        F.sum("nulls").alias("null_count"),
        F.sum("blanks").alias("blank_count"),
        F.sum("padded").alias("padded_count"),
        F.count("trimmed").alias("distinct_count"),
    )
    fields = feed.sparkSession.createDataFrame([(c,) for c in RAW_COLUMNS], "field string")
    return fields.join(per_field, "field", "left").select(
        "field",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("null_count", "blank_count", "padded_count", "distinct_count")
        ],
    )


LOSS_REASONS = ["null_code", "null_nutrient_name", "malformed_ratio", "unparsed_value", "empty_value"]


def loss_audit(cleaned: DataFrame) -> DataFrame:
    """Count cleaned rows that give no measurement in the release, by reason.

    Always five rows; a row may count under several reasons.
    """
    name = F.col("nutrient_name")
    value = F.col("value_raw")
    is_ratio = name == F.lit(RATIO_NUTRIENT)
    slashes = F.char_length(value) - F.char_length(F.replace(value, F.lit("/"), F.lit("")))
    wide = cleaned.agg(
        F.count_if(F.col("code").isNull()).alias("null_code"),
        F.count_if(name.isNull()).alias("null_nutrient_name"),
        F.count_if(is_ratio & (value.isNull() | (slashes < 2))).alias("malformed_ratio"),
        F.count_if(
            name.isNotNull() & ~is_ratio & value.isNotNull() & (value != F.lit(""))
            & ~value.rlike(NUMBER_PATTERN)
        ).alias("unparsed_value"),
        F.count_if(value.isNull() | (value == F.lit(""))).alias("empty_value"),
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in LOSS_REASONS)
    return wide.selectExpr(f"stack({len(LOSS_REASONS)}, {stack}) as (reason, row_count)").select(
        "reason", F.col("row_count").cast("bigint")
    )
