"""Join helpers: size-checked broadcasts and distributed dense row numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension (in rows) that is ever shipped whole to every executor.
# Beyond this the join falls back to a shuffle join planned by Catalyst/AQE.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None
) -> DataFrame:
    """Broadcast ``df`` only when its size is known to be small.

    With ``known_rows`` (a count taken from a manifest, or a fixed bound such
    as k in a top-k) the broadcast is requested explicitly when it is within
    ``max_rows``. Otherwise no hint is given: the planner compares the
    table's size estimate with ``spark.sql.autoBroadcastJoinThreshold``, and
    adaptive execution re-plans from the measured size of each shuffle, so a
    dimension is broadcast while small and joined by shuffle once it grows,
    without running an extra job to count it.
    """
    if known_rows is not None and known_rows <= max_rows:
        return F.broadcast(df)
    return df


def never_broadcast(df: DataFrame) -> DataFrame:
    """Keep a table that grows with its users or foods from being sent whole to every executor.

    The planner takes a file's compressed size for that of its rows, and may send
    hundreds of megabytes through the driver. Joins of this table are shuffled
    instead, and adaptive execution splits a key that holds many of its rows.
    """
    return df.hint("merge")


def with_dense_ids(
    df: DataFrame,
    order: list[Column],
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..N in ``order`` without gathering them into one task.

    Rows are range-partitioned on the ordering (Spark samples the split
    points), sorted within each partition, and given their position inside
    the partition. The tagged rows are checkpointed to the shared checkpoint
    folder: split points come from a sample whose rows arrive in a
    run-dependent order, so positions and counts must be taken from one
    materialised copy. A tiny per-partition count table, one row per
    partition, then turns positions into global ids. ``order`` must be a
    total order over distinct rows; rows equal on every ordering column get
    consecutive ids in unspecified order.

    With ``num_partitions=1`` (for small vocabularies such as category
    names) a plain window numbers the rows in one task instead.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n == 1:
        return df.withColumn(id_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (
        ranged.withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
        )
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        id_col, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_pid", "_pos", "_offset")


# Share of the rows that is read to find keys with many of them.
HOT_KEY_SAMPLE = 0.01

# Parts that a key's rows are split into for each average task's worth of them.
# More than one, since parts meet at random in the tasks.
PARTS_PER_TASK = 4


def hot_keys(df: DataFrame, key: str, tasks: int | None = None, fraction: float = HOT_KEY_SAMPLE) -> dict[object, int]:
    """Keys with more rows than two average tasks, and the parts to split each into.

    ``tasks`` defaults to the number of shuffle partitions. Rows are counted in a
    sample, on the executors; at most ``tasks / 2`` keys can have so many.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=17)
    counted = sample.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    # One job: both sides of the join use the same counts, so that ``df`` is computed once.
    both = counted.crossJoin(F.broadcast(counted.agg(F.sum("n").alias("total"))))
    found = both.where(F.col("n") * F.lit(tasks) > 2 * F.col("total")).where("n > 1").collect()
    return {r[0]: math.ceil(PARTS_PER_TASK * tasks * r["n"] / r["total"]) for r in found}


def salted_join(big: DataFrame, small: DataFrame, key: str, hot: dict[object, int], salt_from: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` that spreads the rows of each hot key over its number of parts.

    Rows of ``big`` with a hot key get a salt from a hash of ``salt_from``
    (deterministic, so a retried task sends every row to the same place);
    the matching rows of ``small`` are copied once per part. Other keys keep
    salt 0 and join as usual, so only the few hot keys pay for the copies.
    """
    if not hot:
        return big.join(small, key, how)
    known = F.create_map(*(F.lit(x) for pair in hot.items() for x in pair))
    parts = F.coalesce(F.try_element_at(known, F.col(key)), F.lit(1))
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*salt_from), parts).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), parts - F.lit(1))))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
