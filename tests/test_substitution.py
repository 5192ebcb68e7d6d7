"""Nearest and leaner foods against a comparison of all pairs, where every value is another."""

from __future__ import annotations

import random

import pytest

from nutrispark.operators.analytics import healthier_alternatives, similar_foods
from nutrispark.operators.clean import clean_feed
from nutrispark.operators.normalize import normalize

from .feed_rows import feed, row


@pytest.mark.parametrize("same_category", [False, True])
def test_nearest_foods_among_dense_values(spark, same_category):
    rng = random.Random(11)
    protein = {f"P{i:03d}": rng.choice([repr(rng.uniform(5, 9)), "7.5", "-0.0"]) for i in range(160)}
    categories = {code: rng.choice("甲乙") for code in protein}
    rows = [row(integration_code=c, sample_name=c, food_category=categories[c], content_per_100g=v) for c, v in protein.items()]
    # One code with a second set of attributes: two foods with the same measurements.
    rows.append(row(integration_code="P005", sample_name="P005 again", food_category=categories["P005"], content_per_100g=None))
    rel = normalize(clean_feed(feed(spark, rows)))
    foods = {r.id: r.code for r in rel.foods.collect()}
    asked = sorted(protein)[::5]
    found = similar_foods(rel, spark.createDataFrame([(1, c) for c in asked], "request_id int, code string"), k=4, tolerance=0.6, same_category=same_category)
    expected = []
    for anchor, code in foods.items():
        if code in asked:
            near = sorted(
                (abs(float(protein[other]) - float(protein[code])), i) for i, other in foods.items()
                if other != code and (not same_category or categories[other] == categories[code])
            )
            expected += [(anchor, rank, i) for rank, (diff, i) in enumerate(near[:4], 1) if diff <= 0.6]
    assert sorted((r.anchor_id, r.rank, r.food_id) for r in found.collect()) == sorted(expected)


@pytest.mark.parametrize("tolerance", [0.6, 2.0, 0.0])
def test_leaner_foods_among_dense_values(spark, tolerance):
    """Many equal fat values, and proteins that lie exactly the tolerance apart."""
    rng = random.Random(5)
    protein = {f"P{i:03d}": rng.choice([repr(rng.uniform(5, 9)), f"{rng.randint(50, 90) / 10}"]) for i in range(200)}
    fat = {code: rng.choice(["1", "2", "3", repr(rng.uniform(1, 4))]) for code in protein}
    rows = [row(integration_code=c, sample_name=c, content_per_100g=v) for c, v in protein.items()]
    rows += [row(integration_code=c, sample_name=c, analysis_item="粗脂肪", content_per_100g=v) for c, v in fat.items()]
    rows.append(row(integration_code="P005", sample_name="P005 again", content_per_100g=None))
    rel = normalize(clean_feed(feed(spark, rows)))
    foods = {r.id: (r.code, float(protein[r.code]), float(fat[r.code])) for r in rel.foods.collect()}
    asked = sorted(protein)[::4]
    found = healthier_alternatives(rel, spark.createDataFrame([(1, c) for c in asked], "request_id int, code string"), tolerance, k=4)
    expected = []
    for anchor, (code, p, f) in foods.items():
        if code in asked:
            leaner = sorted((g, abs(q - p), i) for i, (c, q, g) in foods.items() if c != code and g < f and abs(q - p) <= tolerance)
            expected += [(anchor, rank, i) for rank, (*_, i) in enumerate(leaner[:4], 1)]
    assert sorted((r.anchor_id, r.rank, r.food_id) for r in found.collect()) == sorted(expected)
