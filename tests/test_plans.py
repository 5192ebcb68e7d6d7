"""How jobs over large tables move their rows."""

from __future__ import annotations

from nutrispark.operators import analytics, clean, normalize
from nutrispark.operators.search import food_postings

from .feed_rows import feed, row


def _release(spark):
    return normalize.normalize(clean.clean_feed(feed(spark, [row()])))


def _written(rel, spark, folder):
    """The release's tables read from files, so that plans show only the job's own steps."""
    for name, table in rel.tables().items():
        table.write.parquet(f"{folder}/{name}")
    return normalize.Release(*(spark.read.parquet(f"{folder}/{name}") for name in rel.tables()))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_meal_items_are_not_broadcast(spark):
    rel = _release(spark)
    items = spark.createDataFrame([(1, "x", 100.0)], "meal_id bigint, label string, grams double")
    plan = _plan(analytics.meal_from_labels(rel, items, food_postings(rel.foods)))
    assert "SortMergeJoin [label" in plan


def test_category_profiles_spread_facts_before_grouping(spark, tmp_path):
    plan = _plan(analytics.category_nutrient_profile(_written(_release(spark), spark, tmp_path)))
    assert "Exchange hashpartitioning(food_id" in plan and "REPARTITION_BY_NUM" in plan


def test_wide_rows_spread_facts_before_grouping(spark, tmp_path):
    plan = _plan(analytics.nutrient_wide_matrix(_written(_release(spark), spark, tmp_path)))
    assert "Exchange hashpartitioning(food_id" in plan and "REPARTITION_BY_NUM" in plan


def test_diary_nutrients_get_rows_after_the_last_shuffle(spark, tmp_path):
    entries = spark.createDataFrame([(1, None, "N0417", 50.0)], "user_id bigint, eaten_at timestamp_ntz, code string, grams double")
    plan = _plan(analytics.daily_totals(_written(_release(spark), spark, tmp_path), entries))
    assert "Exchange hashpartitioning(user_id" not in plan[: plan.index("Generate explode")]
