"""Bringing a release up to date with a delivery of new and corrected foods.

A food code in the delivery loses all its standing records and gets the delivered
ones. The new release equals a full build of the records that result, but only the
delivery is cleaned and joined anew: standing foods are renumbered, and standing
measurements follow them to their new ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrispark.operators import normalize as nm
from nutrispark.operators.clean import clean_feed
from nutrispark.operators.joins import broadcast_if_small, hot_keys, salted_join
from nutrispark.operators.normalize import Release
from nutrispark.plans import release as rp
from nutrispark.schema import FACT_COLUMNS, FOOD_ATTRIBUTES

NO_CODE = "record without a food code"


def food_attributes(foods: DataFrame, categories: DataFrame) -> DataFrame:
    """Published foods as ``id`` and the eight attributes that make them."""
    names = broadcast_if_small(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")))
    return foods.join(names, "category_id", "left").select("id", *FOOD_ATTRIBUTES)


def moved_facts(standing: Release, replaced: DataFrame, foods: DataFrame, categories: DataFrame, nutrients: DataFrame) -> DataFrame:
    """The standing facts of foods whose code is not ``replaced``, with the ids of new tables.

    A measurement has one fact for every nutrient of its name. So the facts of one
    old nutrient of each name are its measurements, and they get a fact for every
    new nutrient of that name.
    """
    # As a struct, attributes that are null on both sides are equal.
    attributes = F.struct(*FOOD_ATTRIBUTES).alias("attributes")
    kept = standing.foods.join(replaced, "code", "left_anti")
    before = food_attributes(kept, standing.categories).select(F.col("id").alias("food_id"), attributes)
    after = food_attributes(foods, categories).select(F.col("id").alias("new_food_id"), attributes)
    moved = before.join(after, "attributes").select("food_id", "new_food_id")
    measured = standing.nutrients.groupBy("name").agg(F.min("id").alias("nutrient_id"))
    named = nutrients.select("name", F.col("id").alias("new_nutrient_id"))
    renamed = broadcast_if_small(measured.join(named, "name").select("nutrient_id", "new_nutrient_id"))
    facts = standing.food_nutrients.join(renamed, "nutrient_id").drop("nutrient_id")
    found = salted_join(facts, moved, "food_id", hot_keys(standing.food_nutrients, "food_id"), facts.columns).drop("food_id")
    return found.withColumnsRenamed({"new_food_id": "food_id", "new_nutrient_id": "nutrient_id"}).select(*FACT_COLUMNS)


def update_release(
    standing: rp.PublishedRelease, delivery: DataFrame, root: str, input_name: str, quarantine: DataFrame | None = None
) -> tuple[rp.PublishedRelease, DataFrame]:
    """Publish a new release below ``root``: the standing one with a delivery's records.

    ``delivery`` has the raw feed columns, and any that say where a record is from.
    Records without a food code are left out and join the ``quarantine``, what was
    rejected while reading the delivery. The standing release stays as it is.
    Applying a delivery again, or an empty one, gives the same tables.
    """
    spark, attempt = delivery.sparkSession, rp.new_attempt_path(root)
    codeless = delivery.where(F.col("integration_code").isNull()).withColumn("reason", F.lit(NO_CODE))
    rejected = codeless if quarantine is None else quarantine.unionByName(codeless, allowMissingColumns=True)
    n_rejected = rp.write_quarantine(rejected, attempt)
    clean_feed(delivery).where(F.col("code").isNotNull()).write.parquet(f"{attempt}/{rp.DELIVERED}")
    delivered = spark.read.parquet(f"{attempt}/{rp.DELIVERED}")
    replaced = delivered.select("code").distinct()
    old = standing.release
    records = spark.read.parquet(f"{standing.path}/{rp.CLEANED}").join(replaced, "code", "left_anti").unionByName(delivered)
    made: dict[str, DataFrame] = {}

    def foods(cleaned: DataFrame, categories: DataFrame) -> DataFrame:
        made["categories"] = categories
        kept = food_attributes(old.foods.join(replaced, "code", "left_anti"), old.categories)
        return nm.foods(kept.drop("id").unionByName(delivered.select(*FOOD_ATTRIBUTES)), categories)

    def facts(cleaned: DataFrame, new_foods: DataFrame, nutrients: DataFrame) -> DataFrame:
        new = nm.food_nutrients(delivered, new_foods, nutrients)
        return new.unionByName(moved_facts(old, replaced, new_foods, made["categories"], nutrients))

    return rp.publish(records, attempt, input_name, n_rejected, foods, facts)


def compare_counts(old: rp.PublishedRelease, new: rp.PublishedRelease) -> DataFrame:
    """Rows of each published table in two releases: ``table_name, old_count, row_count``."""
    before, after = old.release.tables(), new.release.tables()
    rows = [(name, before[name].count(), after[name].count()) for name in before]
    return new.release.foods.sparkSession.createDataFrame(rows, "table_name string, old_count bigint, row_count bigint")
