"""An updated release equals a full build of the records that result."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from nutrispark.plans import release as rp
from nutrispark.plans.updates import NO_CODE, compare_counts, update_release
from nutrispark.schema import RAW_COLUMNS

from .feed_rows import base_fixture, feed, row


def contents(published: rp.PublishedRelease) -> dict[str, list]:
    tables = {**published.release.tables(), "food_postings": published.food_postings, "nutrient_postings": published.nutrient_postings}
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


@pytest.fixture(scope="module")
def root():
    return tempfile.mkdtemp(prefix="updates-")


@pytest.fixture(scope="module")
def standing_feed(spark):
    """Made-up foods: one without a code, one with two sets of attributes, and a repeated measurement."""
    extra = [
        row(integration_code=None, sample_name="unnamed", food_category="其他"), row(), row(),
        row(content_description="複驗", content_per_100g="15"),
    ]
    return base_fixture(spark).unionByName(feed(spark, extra))


@pytest.fixture(scope="module")
def standing(spark, standing_feed, root):
    return rp.build_release(spark, standing_feed, root, "standing")[0]


def test_update_equals_full_build(spark, standing_feed, standing, root):
    """Tofu gets other values and a second unit of protein, salmon goes from its category, a new food sorts first."""
    tofu = dict(food_category="豆類", integration_code=" D0310 ", sample_name="板豆腐", per_unit_weight="320克")
    delivered = feed(spark, [
        row(**tofu, content_per_100g="9.1"), row(**tofu, content_unit="mg", content_per_100g="9100"),
        row(food_category="豆類", integration_code="W0156", sample_name="煙燻鮭魚"),
        row(food_category="乳品類", integration_code="A0001", sample_name="起司", analysis_item="鈣", content_unit="mg"),
        row(integration_code=None, sample_name="lost"),
    ])
    before = contents(standing)
    updated, report = update_release(standing, delivered, root, "delivery")
    replaced = F.trim("integration_code").isin("D0310", "W0156", "A0001")
    kept = standing_feed.where(F.col("integration_code").isNull() | ~replaced)
    full, full_report = rp.build_release(spark, kept.unionByName(delivered.where("integration_code is not null")), f"{root}/full", "full")
    assert contents(updated) == contents(full)
    assert report.first().counts == full_report.first().counts
    assert contents(standing) == before and updated.path != standing.path
    rejected = spark.read.parquet(f"{updated.path}/{rp.QUARANTINE}").collect()
    assert [(r.sample_name, r.reason) for r in rejected] == [("lost", NO_CODE)]
    again, _ = update_release(updated, delivered.select(*reversed(RAW_COLUMNS)), root, "delivery")
    assert contents(again) == contents(updated)
    assert rp.latest_release(spark, root).path == again.path
    changed = {r.table_name: (r.old_count, r.row_count) for r in compare_counts(standing, updated).collect()}
    assert changed["foods"] == (6, 7) and changed["categories"] == (5, 5)


def test_empty_delivery_changes_nothing(spark, standing, root):
    updated, _ = update_release(standing, feed(spark, []), root, "nothing")
    assert contents(updated) == contents(standing)
