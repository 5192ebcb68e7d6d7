"""Normalisation: cleaned feed rows into five related tables.

Dimensions are distinct values numbered densely by name; facts resolve each
measurement to its food (by code) and nutrient (by name only). The joins on
code and name are deliberately coarser than the dimension grains, so a code
with two attribute sets or a name under two units multiplies fact rows; the
quality checks report that rather than hiding it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrispark.functions.text import parse_double, utrim
from nutrispark.operators.joins import broadcast_if_small, hot_keys, salted_join, with_dense_ids
from nutrispark.schema import (
    FACT_COLUMNS,
    FOOD_ATTRIBUTES,
    FOODS_COLUMNS,
    NUTRIENTS_COLUMNS,
    RATIO_NUTRIENT,
    RATIO_PARTS,
)


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


# Name dimensions (categories, nutrient groups, nutrients) come from the feed's
# small vocabulary of labels, which does not grow with the number of
# measurements, so they are numbered in a single partition.
VOCABULARY_PARTITIONS = 1


def name_dimension(cleaned: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` numbered 1..N by code point."""
    names = cleaned.select(F.col(column).alias("name")).where(F.col("name").isNotNull()).distinct()
    return with_dense_ids(names, [_asc("name")], num_partitions=VOCABULARY_PARTITIONS).select("id", "name")


def categories(cleaned: DataFrame) -> DataFrame:
    """Food categories: ``id bigint, name string``."""
    return name_dimension(cleaned, "category")


def nutrient_categories(cleaned: DataFrame) -> DataFrame:
    """Nutrient groups after the double-space rule: ``id bigint, name string``."""
    return name_dimension(cleaned, "nutrient_category")


def foods(cleaned: DataFrame, categories_df: DataFrame) -> DataFrame:
    """One row per distinct set of the eight food attributes, numbered by code.

    Nulls compare equal in the distinct. A food without a category keeps a
    null ``category_id``. Ids follow code, then the remaining attributes,
    each ascending with null last.
    """
    distinct = cleaned.select(*FOOD_ATTRIBUTES).distinct()
    cats = broadcast_if_small(categories_df.select(F.col("id").alias("category_id"), F.col("name").alias("category")))
    resolved = distinct.join(cats, "category", "left")
    numbered = with_dense_ids(resolved, [_asc(c) for c in FOOD_ATTRIBUTES])
    return numbered.select(*FOODS_COLUMNS)


def nutrients(cleaned: DataFrame, nutrient_categories_df: DataFrame) -> DataFrame:
    """Ordinary nutrients plus three ratio nutrients per group holding ``P/M/S``.

    The ratio nutrients exist even when no ratio value parses, and have a
    null unit. Ids follow group name, nutrient name, unit (null last).
    """
    name = F.col("nutrient_name")
    ordinary = (
        cleaned.where(name.isNotNull() & (name != F.lit(RATIO_NUTRIENT)))
        .select("nutrient_category", name.alias("name"), "unit")
        .distinct()
    )
    ratio = (
        cleaned.where(name == F.lit(RATIO_NUTRIENT))
        .select("nutrient_category")
        .distinct()
        .select(
            "nutrient_category",
            F.explode(F.array(*[F.lit(p) for p in RATIO_PARTS])).alias("name"),
            F.lit(None).cast("string").alias("unit"),
        )
    )
    groups = broadcast_if_small(
        nutrient_categories_df.select(F.col("id").alias("category_id"), F.col("name").alias("nutrient_category"))
    )
    resolved = ordinary.unionByName(ratio).join(groups, "nutrient_category", "left")
    numbered = with_dense_ids(
        resolved,
        [_asc("nutrient_category"), _asc("name"), _asc("unit")],
        num_partitions=VOCABULARY_PARTITIONS,
    )
    return numbered.select(*NUTRIENTS_COLUMNS)


def _ratio_slashes(value: Column) -> Column:
    return F.char_length(value) - F.char_length(F.replace(value, F.lit("/"), F.lit("")))


def measurements(cleaned: DataFrame) -> DataFrame:
    """Feed rows as (code, nutrient name, value, count, deviation) measurements.

    Ordinary rows pass through with their value parsed. A ``P/M/S`` row with
    at least two slashes becomes three rows, one per ratio part (further
    parts ignored); malformed ratios and rows with a null name give nothing.
    The feed is read once and nothing is shuffled.
    """
    name = F.col("nutrient_name")
    value = F.col("value_raw")

    def measured(of: Column, text: Column) -> Column:
        return F.struct(of.alias("name"), text.alias("text"))

    parts = F.array(
        *(measured(F.lit(p), utrim(F.split_part(value, F.lit("/"), F.lit(i + 1)))) for i, p in enumerate(RATIO_PARTS))
    )
    is_ratio = name == F.lit(RATIO_NUTRIENT)
    found = F.when(~is_ratio, F.array(measured(name, value))).when(is_ratio & (_ratio_slashes(value) >= 2), parts)
    return cleaned.select("code", F.explode(found).alias("m"), "sample_count", "std_deviation").select(
        "code", "m.name", parse_double("m.text").alias("value_per_100g"), "sample_count", "std_deviation"
    )


def _facts(cleaned: DataFrame, foods_df: DataFrame, nutrients_df: DataFrame) -> DataFrame:
    nut = broadcast_if_small(nutrients_df.select(F.col("id").alias("nutrient_id"), "name"))
    food = foods_df.select(F.col("id").alias("food_id"), "code").where(F.col("code").isNotNull())
    with_nutrient = measurements(cleaned).where(F.col("code").isNotNull()).join(nut, "name")
    # A food measured again and again (a reference sample) can hold a large
    # share of all rows; its rows are salted so they spread over many tasks. Such
    # foods show in the codes of the feed, without working out any measurement.
    hot = hot_keys(cleaned, "code")
    salt_from = ["code", "name", "value_per_100g", "sample_count", "std_deviation"]
    return salted_join(with_nutrient, food, "code", hot, salt_from).select(*FACT_COLUMNS)


def fact_scalar_values(cleaned: DataFrame, foods_df: DataFrame, nutrients_df: DataFrame) -> DataFrame:
    """Facts from ordinary measurements only."""
    scalar_only = cleaned.where(F.col("nutrient_name") != F.lit(RATIO_NUTRIENT))
    return _facts(scalar_only, foods_df, nutrients_df)


def fact_ratio_split(cleaned: DataFrame, foods_df: DataFrame, nutrients_df: DataFrame) -> DataFrame:
    """Facts from ``P/M/S`` ratio measurements only, three per well-formed row."""
    ratio_only = cleaned.where(F.col("nutrient_name") == F.lit(RATIO_NUTRIENT))
    return _facts(ratio_only, foods_df, nutrients_df)


def food_nutrients(cleaned: DataFrame, foods_df: DataFrame, nutrients_df: DataFrame) -> DataFrame:
    """All facts: the bag union of ordinary and ratio facts, joined once.

    The nutrient side is small and broadcast after a size check; the food
    side is joined on code with a shuffle join, where adaptive execution
    splits a partition that one very frequent code makes too large.
    """
    return _facts(cleaned, foods_df, nutrients_df)


class Release(NamedTuple):
    """The five published tables of one build."""

    categories: DataFrame
    nutrient_categories: DataFrame
    foods: DataFrame
    nutrients: DataFrame
    food_nutrients: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(zip(self._fields, self))


def food_labels(cleaned: DataFrame) -> DataFrame:
    """The distinct food attributes of a cleaned feed, kept in the checkpoint folder.

    Categories and foods need no more of the feed, so that it is read once for both.
    """
    return cleaned.select(*FOOD_ATTRIBUTES).distinct().checkpoint()


def nutrient_labels(cleaned: DataFrame) -> DataFrame:
    """As :func:`food_labels`, for nutrient groups and nutrients."""
    return cleaned.select("nutrient_category", "nutrient_name", "unit").distinct().checkpoint()


def normalize(cleaned: DataFrame) -> Release:
    """Build all five tables from the cleaned feed: labels first, facts lazily."""
    of_foods, of_nutrients = food_labels(cleaned), nutrient_labels(cleaned)
    cats = categories(of_foods)
    groups = nutrient_categories(of_nutrients)
    foods_df = foods(of_foods, cats)
    nutrients_df = nutrients(of_nutrients, groups).checkpoint()
    facts = food_nutrients(cleaned, foods_df, nutrients_df)
    return Release(cats, groups, foods_df, nutrients_df, facts)
