"""Building and publishing a release: five tables, search postings, report.

A release lives in its own folder below a release root. Every build writes a
fresh attempt folder and writes its manifest last; a folder without a manifest
is not a release. Nothing already written is changed or deleted, so a build
stopped part-way leaves only an incomplete attempt that readers ignore, and a
rerun writes a complete one beside it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from nutrispark.operators import normalize as nm
from nutrispark.operators.clean import clean_feed, loss_audit
from nutrispark.operators.normalize import Release
from nutrispark.operators.search import food_postings, nutrient_postings
from nutrispark.plans import lookup
from nutrispark.schema import RATIO_PREFIX, TABLE_NAMES

POSTING_TABLES = ["food_postings", "nutrient_postings"]
MANIFEST = "_manifest"
REPORT = "_report"
QUARANTINE = "_quarantine"
CLEANED = "_cleaned"
DELIVERED = "_delivered"

# How each published table is laid out on disk, so lookups by these columns
# skip files and row groups through Parquet min/max statistics. Other columns have
# an index that names the files holding a value (see ``lookup``).
LAYOUT = {
    "categories": ["name"],
    "nutrient_categories": ["name"],
    "foods": ["category_id", "code", "id"],
    "nutrients": ["category_id", "name"],
    "food_nutrients": ["nutrient_id", "food_id"],
    "food_postings": ["gram", "food_id"],
    "nutrient_postings": ["gram", "nutrient_id"],
}


# Tables split into one folder per value of a column: facts per nutrient, so
# a job about a few nutrients reads only their folders.
PARTITIONED = {"food_nutrients": "nutrient_id"}
FACT_SCHEMA = T.StructType(
    [
        T.StructField("food_id", T.LongType()),
        T.StructField("nutrient_id", T.LongType()),
        T.StructField("value_per_100g", T.DoubleType()),
        T.StructField("sample_count", T.IntegerType()),
        T.StructField("std_deviation", T.DoubleType()),
    ]
)


class PublishedRelease(NamedTuple):
    """A complete release read back from storage."""

    path: str
    release: Release
    food_postings: DataFrame | None
    nutrient_postings: DataFrame | None

    def lookup(self, table: str, column: str, values: list) -> DataFrame:
        """Rows of a table with one of some values in a column of ``lookup.PATHS``."""
        return lookup.lookup(self.release.tables()[table], self.path, table, column, values)


def new_attempt_path(root: str) -> str:
    """A new, never-used attempt folder below ``root``, ordered by time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{root.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(
    df: DataFrame,
    path: str,
    sort_by: list[str],
    partitions: int | None = None,
    partition_by: str | None = None,
    confirm: bool = False,
) -> DataFrame:
    """Write ``df`` range-clustered on ``sort_by`` and read it back.

    Reading back pins the values (ids included), so later steps never
    recompute them from the feed. With ``partition_by`` the table is also
    split into one folder per value of that column, which lets a join with a
    filtered dimension skip the other folders (dynamic partition pruning). Rows
    equal in ``sort_by`` may go to several files, so a food that is measured again
    and again is written by many tasks. With ``confirm``, the rows read back must equal those written.
    """
    spark = df.sparkSession
    order = [*(F.col(c).asc_nulls_last() for c in sort_by), F.xxhash64(*df.columns)]
    # Without a fixed count, adaptive execution merges neighbouring ranges up
    # to the advisory partition size, so small tables become one file and
    # large ones many, each file holding one contiguous key range.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    rows = ranged.sortWithinPartitions(*sort_by)
    sent = Observation()
    if confirm:
        rows = rows.observe(sent, *_summary(df.columns))
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    table = read_table(spark, path, df.schema)
    if confirm and table.agg(*_summary(df.columns)).first().asDict() != sent.get:
        raise RuntimeError(f"rows read back from {path} differ from those written")
    return table


def _summary(columns: list[str]) -> list[Column]:
    """Number of rows and a checksum that does not depend on their order."""
    return [F.count(F.lit(1)).alias("row_count"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias("checksum")]


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a published table, keeping the column order and types it was written with."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _write_manifest(spark: SparkSession, attempt: str, input_name: str, counts: dict[str, int]) -> None:
    rows = [(attempt, input_name, name, int(n)) for name, n in counts.items()]
    (
        spark.createDataFrame(rows, "release string, input_file string, table_name string, row_count bigint")
        .coalesce(1)
        .write.mode("errorifexists")
        .json(f"{attempt}/{MANIFEST}")
    )


def read_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """The manifest rows of the newest complete release below ``root``, if any."""
    try:
        manifests = spark.read.schema(
            "release string, input_file string, table_name string, row_count bigint"
        ).json(f"{root.rstrip('/')}/run-*/{MANIFEST}")
        latest = manifests.agg(F.max("release")).first()[0]
    except AnalysisException:
        return None
    if latest is None:
        return None
    return manifests.where(F.col("release") == F.lit(latest))


def open_release(spark: SparkSession, path: str) -> PublishedRelease:
    """Read the tables of one complete release folder."""
    tables = {name: spark.read.parquet(f"{path}/{name}") for name in TABLE_NAMES if name != "food_nutrients"}
    tables["food_nutrients"] = read_table(spark, f"{path}/food_nutrients", FACT_SCHEMA)
    postings = {}
    for name in POSTING_TABLES:
        try:
            postings[name] = spark.read.parquet(f"{path}/{name}")
        except AnalysisException:
            postings[name] = None
    return PublishedRelease(path, Release(**tables), postings["food_postings"], postings["nutrient_postings"])


def latest_release(spark: SparkSession, root: str) -> PublishedRelease | None:
    """Open the newest complete release below ``root``, or None."""
    manifest = read_manifest(spark, root)
    if manifest is None:
        return None
    return open_release(spark, manifest.first()["release"])


def report_frame(
    spark: SparkSession,
    input_name: str,
    total_records: int,
    counts: dict[str, int],
    pms_records: int,
    fts_enabled: bool,
    warnings: list[str],
) -> DataFrame:
    """The one-row build report."""
    row = (
        input_name,
        (
            total_records,
            counts["foods"],
            counts["categories"],
            counts["nutrient_categories"],
            counts["nutrients"],
            counts["food_nutrients"],
        ),
        pms_records,
        fts_enabled,
        warnings,
    )
    schema = (
        "input_file string, counts struct<total_records:bigint,foods:bigint,categories:bigint,"
        "nutrient_categories:bigint,nutrients:bigint,food_nutrients:bigint>, "
        "pms_records_processed bigint, fts_enabled boolean, warnings array<string>"
    )
    return spark.createDataFrame([row], schema)


def build_warnings(losses: dict[str, int], fts_enabled: bool) -> list[str]:
    """Warnings for the report: disabled search and rows lost on the way."""
    out = []
    if not fts_enabled:
        out.append("full-text search is disabled: posting tables were not written")
    labels = {
        "null_code": "feed rows without a food code give no measurement",
        "null_nutrient_name": "feed rows without a nutrient name give no measurement",
        "malformed_ratio": "P/M/S rows with fewer than two '/' give no measurement",
        "unparsed_value": "feed rows whose value is not a number keep a null value",
        "empty_value": "feed rows with an empty value keep a null value or give none",
    }
    for reason, n in losses.items():
        if n:
            out.append(f"{labels[reason]}: {n}")
    return out


def write_quarantine(quarantine: DataFrame | None, attempt: str) -> int:
    """Keep what was rejected while reading a feed beside the tables; returns its rows."""
    if quarantine is None:
        return 0
    quarantine.write.mode("errorifexists").parquet(f"{attempt}/{QUARANTINE}")
    return quarantine.sparkSession.read.parquet(f"{attempt}/{QUARANTINE}").count()


def build_release(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    input_name: str,
    with_search: bool = True,
    quarantine: DataFrame | None = None,
    confirm: bool = False,
) -> tuple[PublishedRelease, DataFrame]:
    """Clean, normalise and publish ``feed`` as a new release below ``root``.

    The cleaned feed is written once and read by every table. Lines rejected while
    reading the feed, if given, are kept beside the tables (``_quarantine``) and
    counted in the report's warnings. With ``confirm``, each table read back is
    compared with the rows written. Returns the read-back release and its report.
    """
    attempt = new_attempt_path(root)
    rejected = write_quarantine(quarantine, attempt)
    return publish(
        clean_feed(feed), attempt, input_name, rejected, nm.foods, nm.food_nutrients, with_search=with_search, confirm=confirm
    )


def publish(
    cleaned: DataFrame,
    attempt: str,
    input_name: str,
    rejected: int,
    make_foods: Callable[[DataFrame, DataFrame], DataFrame],
    make_facts: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    with_search: bool = True,
    confirm: bool = False,
) -> tuple[PublishedRelease, DataFrame]:
    """Write a release of a cleaned feed to the folder ``attempt``, its manifest last.

    ``make_foods`` gives the foods from the cleaned feed and the categories,
    ``make_facts`` the facts from the feed, foods and nutrients. Each dimension is
    written and read back before the facts join against it, so ids are fixed once.
    """
    spark = cleaned.sparkSession
    write = partial(write_table, confirm=confirm)
    # The cleaned feed is written once beside the tables and read back: every
    # table reads it (each only its own columns), its lineage is cut, and a
    # lost executor costs a re-read, not a re-clean of the feed.
    cleaned.write.mode("errorifexists").parquet(f"{attempt}/{CLEANED}")
    cleaned = spark.read.parquet(f"{attempt}/{CLEANED}")
    # Independent tables are written by concurrent jobs; each step waits only
    # for the tables it joins against. Small jobs then share the cores
    # instead of leaving most of them idle one after another.
    with ThreadPoolExecutor(max_workers=4) as pool:
        f_total = pool.submit(cleaned.count)
        f_losses = pool.submit(lambda: {r["reason"]: r["row_count"] for r in loss_audit(cleaned).collect()})
        f_cats = pool.submit(
            write, nm.categories(cleaned), f"{attempt}/categories", LAYOUT["categories"], 1
        )
        f_groups = pool.submit(
            write,
            nm.nutrient_categories(cleaned),
            f"{attempt}/nutrient_categories",
            LAYOUT["nutrient_categories"],
            1,
        )
        cats, groups = f_cats.result(), f_groups.result()
        f_foods = pool.submit(write, make_foods(cleaned, cats), f"{attempt}/foods", LAYOUT["foods"])
        f_nutrients = pool.submit(
            write, nm.nutrients(cleaned, groups), f"{attempt}/nutrients", LAYOUT["nutrients"], 1
        )
        foods, nutrients = f_foods.result(), f_nutrients.result()
        f_facts = pool.submit(
            write,
            make_facts(cleaned, foods, nutrients),
            f"{attempt}/food_nutrients",
            LAYOUT["food_nutrients"],
            None,
            PARTITIONED["food_nutrients"],
        )
        fposts = nposts = None
        if with_search:
            f_fposts = pool.submit(
                write, food_postings(foods), f"{attempt}/food_postings", LAYOUT["food_postings"]
            )
            f_nposts = pool.submit(
                write,
                nutrient_postings(nutrients),
                f"{attempt}/nutrient_postings",
                LAYOUT["nutrient_postings"],
                1,
            )
            fposts, nposts = f_fposts.result(), f_nposts.result()
        release = Release(cats, groups, foods, nutrients, f_facts.result())
        tables = release.tables()
        indexes = [pool.submit(lookup.write_index, tables[name], attempt, name, column) for name, column in lookup.PATHS]
        counts = dict(zip(tables, pool.map(DataFrame.count, tables.values())))
        for index in indexes:
            index.result()
        total_records = f_total.result()
        losses = f_losses.result()
    pms = nutrients.where(F.col("name").startswith(RATIO_PREFIX)).count()
    warnings = build_warnings(losses, with_search)
    if rejected:
        warnings.append(f"parts of the delivery were rejected and quarantined: {rejected}")
    report = report_frame(spark, input_name, total_records, counts, pms, with_search, warnings)
    report.coalesce(1).write.mode("errorifexists").json(f"{attempt}/{REPORT}")
    _write_manifest(spark, attempt, input_name, counts)
    return PublishedRelease(attempt, release, fposts, nposts), report


def ensure_release(
    spark: SparkSession, feed: DataFrame, root: str, input_name: str
) -> PublishedRelease:
    """The newest complete release below ``root``, building one if there is none.

    Builds are deterministic, so any complete release of the same feed has
    the same content; an incomplete attempt is never opened.
    """
    found = latest_release(spark, root)
    if found is not None:
        return found
    published, _ = build_release(spark, feed, root, input_name)
    return published


REPORT_SCHEMA = (
    "input_file string, counts struct<total_records:bigint,foods:bigint,categories:bigint,"
    "nutrient_categories:bigint,nutrients:bigint,food_nutrients:bigint>, "
    "pms_records_processed bigint, fts_enabled boolean, warnings array<string>"
)


def read_report(spark: SparkSession, release_path: str) -> DataFrame:
    """The build report written beside a release's tables."""
    return spark.read.schema(REPORT_SCHEMA).json(f"{release_path}/{REPORT}")


def release_counts(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, row_count`` of the newest complete release, in table order."""
    manifest = read_manifest(spark, root)
    order = spark.createDataFrame(list(enumerate(TABLE_NAMES)), "pos int, table_name string")
    return manifest.join(order, "table_name").orderBy("pos").select("table_name", "row_count")
