"""Reading the raw measurement feed with its fixed all-string schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.schema import RAW_COLUMNS, RAW_SCHEMA


def read_feed(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read feed Parquet files as the 14 raw string columns.

    The schema is given, never inferred, so a file with an unexpected type
    fails at read time instead of silently changing the cleaned values.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spread(spark.read.schema(RAW_SCHEMA).parquet(*paths).select(*RAW_COLUMNS))


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before row-by-row work.

    A feed delivered as a few files with one row group each is read by one or
    two tasks. When the input has fewer partitions than the cluster has task
    slots, rows are redistributed by a hash of the whole row (cheaper than
    round-robin, which sorts every row first, and just as deterministic); a
    large input, already split into many partitions, is left as it is and
    never shuffled for this.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots, F.xxhash64(*df.columns))
    return df
