"""Normalisation of the base fixture and of malformed ratio values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nutrispark.operators import analytics as an
from nutrispark.operators import normalize as nm
from nutrispark.operators.clean import clean_feed
from nutrispark.operators.joins import hot_keys, with_dense_ids
from nutrispark.operators.normalize import normalize
from nutrispark.schema import RATIO_PARTS

from .feed_rows import base_fixture, feed, row


def test_base_fixture(spark):
    rel = normalize(clean_feed(base_fixture(spark)))
    assert [tuple(r) for r in rel.categories.orderBy("id").collect()] == [(1, "蔬菜類"), (2, "豆類"), (3, "魚貝類")]
    assert [r.name for r in rel.nutrient_categories.orderBy("id").collect()] == ["一般成分", "熱量", "礦物質", "脂肪酸"]
    names = [r.name for r in rel.nutrients.orderBy("id").collect()]
    assert names == ["粗蛋白", "膳食纖維", "熱量", "鈉", RATIO_PARTS[1], RATIO_PARTS[0], RATIO_PARTS[2]]
    assert rel.foods.count() == 3
    assert rel.food_nutrients.count() == 9
    top = [tuple(r) for r in an.top_foods_by_nutrient(rel).collect()]
    assert top == [("煙燻鮭魚", 23.8), ("板豆腐", 8.7)]
    assert an.foods_by_nutrient_thresholds(rel).count() == 0


# Three parts are taken, further ones ignored; with fewer there is no ratio.
RATIOS = [
    ("0.8/2.25/1", [0.8, 2.25, 1.0]),
    ("4e-1/ 7 /\u30003.5\u3000", [0.4, 7.0, 3.5]),
    ("3/2/1/0/-1", [3.0, 2.0, 1.0]),
    ("5//n.d.", [5.0, None, None]),
    ("-2/NaN/6\n", [-2.0, None, None]),
    (" / / ", [None, None, None]),
    ("7/8", None),
    ("12.5", None),
    ("\u3000", None),
    (None, None),
]


@pytest.mark.parametrize("raw, expected", RATIOS)
def test_ratio_split(spark, raw, expected):
    df = feed(spark, [row(analysis_category="脂肪酸", analysis_item="P/M/S", content_unit=None, content_per_100g=raw)])
    rel = normalize(clean_feed(df))
    assert rel.nutrients.where(F.col("name").isin(*RATIO_PARTS)).count() == 3
    facts = rel.food_nutrients.join(
        rel.nutrients.select(F.col("id").alias("nutrient_id"), "name"), "nutrient_id"
    ).collect()
    if expected is None:
        assert facts == []
    else:
        got = {r.name: r.value_per_100g for r in facts}
        assert got == dict(zip(RATIO_PARTS, expected))


def test_fan_out_on_code_and_name(spark):
    df = feed(spark, [
        row(content_description="整粒"),
        row(content_description="整粒(複驗)"),
        row(analysis_item="維生素A總量", content_unit="I.U."),
        row(analysis_item="維生素A總量", content_unit="ug RE"),
    ])
    rel = normalize(clean_feed(df))
    assert rel.foods.count() == 2
    # each vitamin A row meets 2 foods x 2 nutrients; the protein rows meet 2 foods
    assert rel.food_nutrients.count() == 2 * 2 * 2 + 2 * 2


@pytest.mark.parametrize("partitions", [2, 3, 8])
def test_dense_ids_any_partitioning(spark, partitions):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 503).cast("string").alias("k"))
    out = with_dense_ids(df, [F.col("k").asc()], num_partitions=partitions).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, 501))
    ordered = [r.k for r in sorted(out, key=lambda r: r.id)]
    assert ordered == sorted(ordered)


def test_frequent_foods_are_found_without_working_out_measurements(spark, monkeypatch):
    """Their codes are enough; splitting ratios and joining nutrients for it would double the work."""
    searched = []
    monkeypatch.setattr(nm, "hot_keys", lambda df, key: searched.append(df.select(key)) or hot_keys(df, key))
    rel = normalize(clean_feed(base_fixture(spark)))
    assert rel.food_nutrients.count() == 9
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in searched]
    assert len(plans) == 1 and "Generate" not in plans[0] and "Join" not in plans[0]
