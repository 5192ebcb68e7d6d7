"""Looking up rows of a release by one value, without reading whole tables.

Each lookup path, a table's column, has an index beside the tables: rows of
``low, high, file, row_count`` that say which files hold which values. Columns that
the files are ordered by have one row per file, the range of its values, taken from
the file's footer. Others have one row per value and file. A lookup reads its part
of the index and then only the files it names, where row groups are skipped by
their statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from nutrispark.sources.parquet_footers import column_ranges

INDEXES = "_lookup"

# The paths, and whether the table's files are ordered by the column.
PATHS = {
    ("foods", "category_id"): True,
    ("foods", "name_zh"): False,
    ("foods", "code"): False,
    ("nutrients", "category_id"): True,
    ("nutrients", "name"): False,
    ("food_nutrients", "food_id"): True,
    ("food_nutrients", "nutrient_id"): True,
}


def _inside(name: str, path: Column) -> Column:
    """A file's place below the table's folder."""
    return F.substring_index(path, f"/{name}/", -1)


def _footer_index(table: DataFrame, name: str, column: str) -> DataFrame:
    kind = table.schema[column].dataType
    ranges = column_ranges(table.sparkSession, table.inputFiles(), column)
    return ranges.select(
        F.col("low").cast(kind).alias("low"), F.col("high").cast(kind).alias("high"),
        _inside(name, F.col("file")).alias("file"), "row_count",
    )


def write_index(table: DataFrame, release_path: str, name: str, column: str) -> None:
    """Write the index of one path for a table of the release that was read back."""
    if PATHS[name, column]:
        index = _footer_index(table, name, column).where("row_count > 0")
    else:
        value = F.col(column)
        held = table.where(value.isNotNull()).groupBy(value.alias("low"), _inside(name, F.col("_metadata.file_path")).alias("file"))
        index = held.agg(F.count(F.lit(1)).alias("row_count")).select("low", F.col("low").alias("high"), "file", "row_count")
    index.repartitionByRange("low", "file").sortWithinPartitions("low", "file").write.parquet(f"{release_path}/{INDEXES}/{name}.{column}")


def read_index(table: DataFrame, release_path: str, name: str, column: str) -> DataFrame:
    kind = table.schema[column].dataType.simpleString()
    schema = f"low {kind}, high {kind}, file string, row_count bigint"
    return table.sparkSession.read.schema(schema).parquet(f"{release_path}/{INDEXES}/{name}.{column}")


def lookup(table: DataFrame, release_path: str, name: str, column: str, values: list) -> DataFrame:
    """The rows of a release's table whose ``column`` equals one of some values.

    The driver gets the names of the files that hold them, as it does for any read.
    """
    if not values:
        return table.limit(0)
    index = read_index(table, release_path, name, column)
    holds = reduce(Column.__or__, [(F.col("low") <= F.lit(v)) & (F.col("high") >= F.lit(v)) for v in values])
    files = [r.file for r in index.where(holds).select("file").distinct().collect()]
    if not files:
        return table.limit(0)
    folder = f"{release_path}/{name}"
    reader = table.sparkSession.read.schema(table.schema).option("basePath", folder)
    found = reader.parquet(*(f"{folder}/{file}" for file in sorted(files)))
    return found.select(*table.columns).where(F.col(column).isin(*values))


def count_lookups(tables: dict[str, DataFrame], release_path: str) -> DataFrame:
    """Per path: its distinct values, and the rows found by looking up each of them once.

    All values are looked up together: each row is found if the index says that its
    file holds its value.
    """
    counted = []
    for (name, column), ordered in PATHS.items():
        table = tables[name]
        rows = table.select(F.col(column).alias("value"), _inside(name, F.col("_metadata.file_path")).alias("file"))
        index = read_index(table, release_path, name, column).withColumnRenamed("file", "held_in")
        same = (F.col("file") == F.col("held_in")) & F.col("value").between(F.col("low"), F.col("high"))
        if not ordered:
            same = same & (F.col("value") == F.col("low"))
        found = rows.where(F.col("value").isNotNull()).join(index, same, "left")
        counted.append(
            found.agg(F.count_distinct("value").alias("key_count"), F.count("held_in").alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "key_count", "row_count"
            )
        )
    return reduce(DataFrame.union, counted)


def check_lookup_layout(tables: dict[str, DataFrame], release_path: str) -> DataFrame:
    """Whether each lookup path leads to all rows of its table.

    Compares the indexes with the footers of the table's files: a file is faulty if
    the index does not name it with exactly its range and number of values, or names
    it though it is gone. Neither reads the tables. Returns ``table_name,
    column_name, files, faulty, passed``, one row per path.
    """
    checked = []
    for name, column in PATHS:
        table = tables[name]
        footers = _footer_index(table, name, column).where("row_count > 0")
        try:
            index = read_index(table, release_path, name, column)
        except AnalysisException:  # the path has no index
            index = footers.limit(0)
        named = index.groupBy("file").agg(
            F.min("low").alias("first"), F.max("high").alias("last"), F.sum("row_count").alias("indexed")
        )
        both = footers.join(named, "file", "full")
        # Footers do not tell the range of very long texts.
        fits = (
            (F.col("row_count") == F.col("indexed"))
            & F.coalesce(F.col("low") == F.col("first"), F.lit(True))
            & F.coalesce(F.col("high") == F.col("last"), F.lit(True))
        )
        checked.append(
            both.agg(F.count(F.lit(1)).alias("files"), F.count_if(~F.coalesce(fits, F.lit(False))).alias("faulty")).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "files", "faulty",
                (F.col("faulty") == 0).alias("passed"),
            )
        )
    return reduce(DataFrame.union, checked)
