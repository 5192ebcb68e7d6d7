"""Lookups by value read few files and miss no row; the audit notices damaged paths."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from nutrispark.plans import lookup
from nutrispark.plans import release as rp

from .feed_rows import feed, row

FOODS = 240


@pytest.fixture(scope="module")
def published(spark):
    """A release of several files a table; categories are spread over all codes."""
    rows = []
    for i in range(FOODS):
        food = dict(
            integration_code=None if i == 7 else f"C{i:04d}", sample_name=f"food {i // 2}",
            food_category=None if i == 9 else f"category {i % 6}",
        )
        rows += [row(**food, analysis_item=item, content_per_100g=str(i)) for item in ("粗蛋白", "粗脂肪")]
    # Otherwise tables this small become one file each.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        yield rp.build_release(spark, feed(spark, rows), tempfile.mkdtemp(prefix="lookup-"), "made up")[0]
    finally:
        spark.conf.set(merging, before)


def test_lookups_find_all_rows_in_few_files(published):
    tables = published.release.tables()
    for (name, column), _ in lookup.PATHS.items():
        table = tables[name]
        value = table.where(F.col(column).isNotNull()).agg(F.min(column)).first()[0]
        found = published.lookup(name, column, [value])
        expected = table.where(F.col(column) == F.lit(value))
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
        files = len(table.inputFiles())
        assert name == "nutrients" or (files >= 4 and len(found.inputFiles()) <= files / 2)


def test_values_without_rows(published):
    assert published.lookup("foods", "name_zh", ["food 0 "]).collect() == []
    assert published.lookup("foods", "name_zh", []).collect() == []
    names = published.lookup("foods", "name_zh", ["food 0", "food 119", "none"]).select("name_zh").collect()
    assert sorted(r.name_zh for r in names) == ["food 0"] * 2 + ["food 119"] * 2


def test_each_value_is_looked_up_once(published):
    counts = {(r.table_name, r.column_name): (r.key_count, r.row_count) for r in
              lookup.count_lookups(published.release.tables(), published.path).collect()}
    assert counts == {
        ("foods", "category_id"): (6, FOODS - 1), ("foods", "name_zh"): (FOODS // 2, FOODS),
        ("foods", "code"): (FOODS - 1, FOODS - 1), ("nutrients", "category_id"): (1, 2), ("nutrients", "name"): (2, 2),
        ("food_nutrients", "food_id"): (FOODS - 1, 2 * FOODS - 2), ("food_nutrients", "nutrient_id"): (2, 2 * FOODS - 2),
    }


def passed(published) -> dict:
    found = lookup.check_lookup_layout(published.release.tables(), published.path).collect()
    return {(r.table_name, r.column_name): r.passed for r in found}


def test_paths_of_a_release_pass(published):
    assert passed(published) == dict.fromkeys(lookup.PATHS, True)


@pytest.mark.parametrize("fault", ["gone", "no index", "wrong file", "fewer rows"])
def test_damaged_paths_fail(published, monkeypatch, fault):
    """Faults are planted where the indexes are read, but for one path; the release stays as it is."""
    read, whole = lookup.read_index, ("foods", "code")

    def damaged(table, release_path, name, column):
        if (name, column) == whole:
            return read(table, release_path, name, column)
        if fault == "no index":
            return read(table, f"{release_path}/none", name, column)
        index = read(table, release_path, name, column)
        first = F.col("file") == index.agg(F.min("file")).first()[0]
        if fault == "gone":
            return index.where(~first)
        if fault == "wrong file":
            return index.withColumn("file", F.when(first, F.lit("other.parquet")).otherwise(F.col("file")))
        return index.withColumn("row_count", F.when(first, F.col("row_count") - 1).otherwise(F.col("row_count")))

    monkeypatch.setattr(lookup, "read_index", damaged)
    assert passed(published) == {path: path == whole for path in lookup.PATHS}
