"""Splitting hot keys changes where rows are joined, never which rows come out."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from nutrispark.operators.joins import hot_keys, salted_join


def skewed(spark):
    """One key holds about half of the rows."""
    key = F.when(F.col("id") % 2 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), (F.col("id") % 97).cast("string")))
    return spark.range(0, 20000).select(key.alias("code"), F.col("id").alias("v"))


def test_salted_join_equals_plain_join(spark):
    big = skewed(spark)
    small = spark.createDataFrame(
        [("HOT", 1), ("HOT", 2)] + [(f"K{i}", 10 + i) for i in range(0, 97, 2)] + [(None, 999)],
        "code string, food_id int",
    )
    hot = hot_keys(big, "code", tasks=16, fraction=0.2)
    assert set(hot) == {"HOT"} and 30 <= hot["HOT"] <= 34
    salted = Counter(tuple(r) for r in salted_join(big, small, "code", hot, ["code", "v"]).collect())
    plain = Counter(tuple(r) for r in big.join(small, "code").collect())
    assert salted == plain
    assert sum(salted.values()) == 2 * 10000 + sum(1 for i in range(20000) if i % 2 and (i % 97) % 2 == 0)


def test_no_task_joins_much_more_than_others(spark):
    big, tasks = skewed(spark), 16
    small = big.select("code").distinct()
    settings = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = salted_join(big, small, "code", hot_keys(big, "code", fraction=0.2), ["code", "v"])
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 20000 and sizes[-1] <= 3 * sizes[len(sizes) // 2]


def test_no_hot_keys_is_a_plain_join(spark):
    big = spark.range(0, 1000).select((F.col("id") % 500).cast("string").alias("k"), "id")
    small = spark.range(0, 500).select(F.col("id").cast("string").alias("k"), (F.col("id") * 2).alias("w"))
    assert hot_keys(big, "k", tasks=8, fraction=1.0) == {}
    assert hot_keys(big.limit(0), "k") == {}
    assert salted_join(big, small, "k", {}, ["k", "id"]).count() == 1000
