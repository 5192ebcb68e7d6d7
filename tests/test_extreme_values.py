"""Numbers with stray line breaks, huge totals and huge nutrient values."""

from __future__ import annotations

from pyspark.sql import functions as F

from nutrispark import jobs
from nutrispark.functions.text import parse_double, round_half_away
from nutrispark.operators import analytics as an
from nutrispark.operators.clean import clean_feed
from nutrispark.operators.normalize import normalize

from .feed_rows import feed, row


def test_line_break_is_no_number(spark):
    df = spark.createDataFrame([("5\n",), ("5",)], "t string").select(parse_double("t").alias("v"))
    assert [r.v for r in df.collect()] == [None, 5.0]


def test_huge_values_keep_their_size(spark):
    df = spark.createDataFrame([(2e18,), (-2e18,), (0.25,), (-0.25,)], "x double").select(round_half_away("x", 1).alias("v"))
    assert [r.v for r in df.collect()] == [2e18, -2e18, 0.3, -0.3]


def test_substitution_with_a_huge_value(spark):
    rows = [row(integration_code=f"H{i}", sample_name=f"food{i}", content_per_100g=v) for i, v in enumerate(["1e30", "10", "11"])]
    rel = normalize(clean_feed(feed(spark, rows)))
    requests = spark.createDataFrame([(1, "H0"), (1, "H1")], "request_id bigint, code string")
    found = an.similar_foods(rel, requests).collect()
    assert [(r.anchor_id, r.food_id, r["diff"]) for r in found] == [(2, 3, 1.0)]


def test_changed_feed_gives_new_release(spark, tmp_path):
    feed(spark, [row(), row(integration_code="Q1")]).write.parquet(f"{tmp_path}/food_records.parquet")
    first = jobs.release_root(spark, str(tmp_path))
    assert jobs.release_root(spark, str(tmp_path)) == first
    assert jobs.table_counts(spark, str(tmp_path)).filter(F.col("table_name") == "foods").first().row_count == 2
    feed(spark, [row()]).write.mode("overwrite").parquet(f"{tmp_path}/food_records.parquet")
    assert jobs.release_root(spark, str(tmp_path)) != first
    assert jobs.table_counts(spark, str(tmp_path)).filter(F.col("table_name") == "foods").first().row_count == 1
