"""Runnable jobs: each takes a session and a folder of input tables.

The folder holds one Parquet table per input (``food_records.parquet``,
``recipe_lines.parquet`` and so on). Jobs that work on the published tables
first open the newest complete release built from that folder's feed,
building and publishing it once if there is none. Releases live below the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import inspect
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark import schema
from nutrispark.functions import text
from nutrispark.operators import analytics as an
from nutrispark.operators import clean as cl
from nutrispark.operators import normalize as nm
from nutrispark.operators import quality as qa
from nutrispark.operators import reports
from nutrispark.operators import search as se
from nutrispark.plans import lookup
from nutrispark.plans import release as rp
from nutrispark.plans.deliveries import build_from_lines, write_intake
from nutrispark.plans.diary import DiaryTable
from nutrispark.plans.sql_console import run_sql
from nutrispark.session import shared_dir
from nutrispark.sources.feed import read_feed
from nutrispark.sources.json_feed import parse_lines

FEED_TABLE = "food_records"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed of the folder with its explicit all-string schema."""
    return read_feed(spark, f"{data_dir.rstrip('/')}/{FEED_TABLE}.parquet")


def release_root(spark: SparkSession, data_dir: str, source: str = FEED_TABLE, kind: str = "full") -> str:
    """Where releases of this folder's feed are published.

    The place depends on the feed's files (path, length and time of change) and
    on the code that builds a release, so a release is never read for another
    feed or after a change of its rules. Each ``kind`` of release has its own place.
    """
    location = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{location}/{source}.parquet")
    state = sorted(map(str, files.select("path", "length", "modificationTime").collect()))
    code = [inspect.getsource(module) for module in (cl, nm, se, rp, lookup, text, schema)]
    key = hashlib.sha1(repr((location, source, state, code)).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/nutrispark/releases/{source}-{kind}-{key}"


_OPENED: dict[tuple[str, str], rp.PublishedRelease] = {}


def published(spark: SparkSession, data_dir: str) -> rp.PublishedRelease:
    """The newest complete release of the folder's feed, built if missing."""
    root = release_root(spark, data_dir)
    key = (spark.sparkContext.applicationId, root)
    if key not in _OPENED:
        _OPENED[key] = rp.ensure_release(
            spark, feed(spark, data_dir), root, f"{data_dir.rstrip('/')}/{FEED_TABLE}.parquet"
        )
    return _OPENED[key]


def release(spark: SparkSession, data_dir: str) -> nm.Release:
    """The five published tables of the folder's feed."""
    return published(spark, data_dir).release


# --------------------------------------------------------------------------
# Cleaning


def clean_rename_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.rename_trim(feed(spark, data_dir))


def clean_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.blank_optional_to_null(feed(spark, data_dir))


def clean_unit_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.unit_numbers(feed(spark, data_dir))


def clean_lenient_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.lenient_numbers(feed(spark, data_dir))


def clean_double_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.double_spaces(feed(spark, data_dir))


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.clean_feed(feed(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.column_profile(feed(spark, data_dir))


def feed_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.loss_audit(cl.clean_feed(feed(spark, data_dir)))


# --------------------------------------------------------------------------
# Normalisation (computed from the feed, not read from a release)


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.categories(cl.clean_feed(feed(spark, data_dir)))


def dim_nutrient_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.nutrient_categories(cl.clean_feed(feed(spark, data_dir)))


def dim_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cl.clean_feed(feed(spark, data_dir))
    return nm.foods(cleaned, nm.categories(cleaned))


def dim_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cl.clean_feed(feed(spark, data_dir))
    return nm.nutrients(cleaned, nm.nutrient_categories(cleaned))


def fact_scalar_values(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cl.clean_feed(feed(spark, data_dir))
    return nm.fact_scalar_values(cleaned, dim_foods(spark, data_dir), dim_nutrients(spark, data_dir))


def fact_ratio_split(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cl.clean_feed(feed(spark, data_dir))
    return nm.fact_ratio_split(cleaned, dim_foods(spark, data_dir), dim_nutrients(spark, data_dir))


def fact_food_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    return nm.normalize(cl.clean_feed(feed(spark, data_dir))).food_nutrients


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five published tables, counted from the tables themselves."""
    tables = release(spark, data_dir).tables()
    counts = [df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name, df in tables.items()]
    return reduce(DataFrame.union, counts)


# --------------------------------------------------------------------------
# Shipped queries over the release


def top_foods_by_nutrient(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_foods_by_nutrient(release(spark, data_dir))


def foods_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.foods_by_name(release(spark, data_dir))


def food_profile_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.food_profile_by_name(release(spark, data_dir))


def food_profile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.food_profile_by_id(release(spark, data_dir))


def foods_by_nutrient_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.foods_by_nutrient_thresholds(release(spark, data_dir))


def recipe_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.recipe_nutrition(release(spark, data_dir), table(spark, data_dir, "recipe_lines"))


def recipe_edible_portion(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.recipe_edible_portion(release(spark, data_dir), table(spark, data_dir, "recipe_lines"))


def nutrients_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.nutrients_by_name(release(spark, data_dir))


def category_food_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.category_food_counts(release(spark, data_dir))


def foods_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.foods_in_category(release(spark, data_dir))


def top_foods_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_foods_per_category(release(spark, data_dir))


# --------------------------------------------------------------------------
# Search


def _postings(spark: SparkSession, data_dir: str) -> rp.PublishedRelease:
    pub = published(spark, data_dir)
    if pub.food_postings is None or pub.nutrient_postings is None:
        raise RuntimeError(f"release {pub.path} was published without search postings")
    return pub


def trigram_index_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return _postings(spark, data_dir).food_postings


def trigram_index_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _postings(spark, data_dir).nutrient_postings


def search_foods_match(spark: SparkSession, data_dir: str) -> DataFrame:
    pub = _postings(spark, data_dir)
    return se.search_foods(spark, "雞胸肉", pub.release.foods, pub.food_postings)


def search_nutrients_match(spark: SparkSession, data_dir: str) -> DataFrame:
    pub = _postings(spark, data_dir)
    return se.search_nutrients(spark, "維生素", pub.release.nutrients, pub.nutrient_postings)


def search_short_term(spark: SparkSession, data_dir: str) -> DataFrame:
    pub = _postings(spark, data_dir)
    return se.search_short_term(spark, "蛋", pub.release.foods, pub.food_postings)


def search_foods_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    pub = _postings(spark, data_dir)
    terms = table(spark, data_dir, "search_terms")
    return se.per_text(terms, lambda texts: se.match_foods(texts, pub.release.foods, pub.food_postings))


# --------------------------------------------------------------------------
# Scenarios


def daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.daily_intake(release(spark, data_dir), table(spark, data_dir, "intake_log"))


def macro_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.macro_ratio(daily_intake(spark, data_dir))


def verify_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.verify_labels(release(spark, data_dir), table(spark, data_dir, "declared_labels"))


def foods_in_nutrient_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.foods_in_nutrient_range(release(spark, data_dir))


def compare_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.compare_foods(release(spark, data_dir), table(spark, data_dir, "food_requests"))


def cooking_method_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.cooking_method_impact(release(spark, data_dir))


def category_nutrient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.category_nutrient_profile(release(spark, data_dir))


def nutrient_wide_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.nutrient_wide_matrix(release(spark, data_dir))


def intake_log_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the diary log into a new written diary table and read its current entries."""
    stamp = rp.new_attempt_path("").lstrip("/")
    diary = DiaryTable(spark, f"{shared_dir(spark)}/nutrispark/diary/{stamp}")
    diary.merge(table(spark, data_dir, "intake_log"))
    return diary.current()


def fuzzy_food_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    pub = _postings(spark, data_dir)

    def facts(texts: DataFrame) -> DataFrame:
        return an.fuzzy_food_lookup(pub.release, se.match_foods(texts, pub.release.foods, pub.food_postings))

    return se.per_text(table(spark, data_dir, "search_terms"), facts)


def meal_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    pub = _postings(spark, data_dir)
    return an.meal_from_labels(pub.release, table(spark, data_dir, "meal_labels"), pub.food_postings)


def similar_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.similar_foods(release(spark, data_dir), table(spark, data_dir, "food_requests"))


def healthier_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.healthier_alternatives(release(spark, data_dir), table(spark, data_dir, "food_requests"))


def nutrient_density_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.nutrient_density_ranking(release(spark, data_dir))


def recipe_per_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, servings = (table(spark, data_dir, name) for name in ("recipe_lines", "recipe_servings"))
    return reports.recipe_per_serving(release(spark, data_dir), lines, servings)


def intake_vs_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = (table(spark, data_dir, name) for name in ("intake_log", "diary_users", "daily_reference"))
    return reports.intake_vs_reference(release(spark, data_dir), *inputs)


def pooled_nutrient_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pooled_nutrient_values(release(spark, data_dir))


def implausible_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.implausible_foods(release(spark, data_dir))


def complete_food_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.complete_food_profiles(release(spark, data_dir))


# --------------------------------------------------------------------------
# Quality


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_row_counts(release(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_foreign_keys(release(spark, data_dir))


def check_required_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_required_members(release(spark, data_dir))


def check_nutrient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_nutrient_coverage(release(spark, data_dir))


def check_no_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_no_negatives(release(spark, data_dir))


def check_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_duplicate_codes(release(spark, data_dir))


def check_declared_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.check_declared_constraints(release(spark, data_dir))


def check_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    pub = published(spark, data_dir)
    return qa.check_search_index(spark, pub.release, pub.food_postings, pub.nutrient_postings)


def validate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    pub = published(spark, data_dir)
    return qa.validate_release(spark, pub.release, pub.food_postings, pub.nutrient_postings)


def check_lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each lookup path of the newest release leads to all rows of its table."""
    pub = published(spark, data_dir)
    return lookup.check_lookup_layout(pub.release.tables(), pub.path)


def nutrient_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.nutrient_outliers(release(spark, data_dir))


def nutrient_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.nutrient_outliers_approx(release(spark, data_dir))


# --------------------------------------------------------------------------
# Builds, files and the SQL console


def build_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish a new release of the folder's feed; one row per table."""
    root = release_root(spark, data_dir)
    pub, _ = rp.build_release(spark, feed(spark, data_dir), root, f"{data_dir.rstrip('/')}/{FEED_TABLE}.parquet")
    _OPENED[(spark.sparkContext.applicationId, root)] = pub
    return rp.release_counts(spark, root)


def intake_root(spark: SparkSession) -> str:
    """Where deliveries are taken in."""
    return f"{shared_dir(spark)}/nutrispark/intake"


def ingest_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the delivered JSON lines (``feed_lines``); bad lines are written to a quarantine table."""
    return write_intake(parse_lines(table(spark, data_dir, "feed_lines")), intake_root(spark)).records


def build_release_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered JSON lines, then build and publish a release of them."""
    root = release_root(spark, data_dir, source="feed_lines")
    build_from_lines(table(spark, data_dir, "feed_lines"), root, f"{data_dir.rstrip('/')}/feed_lines.parquet")
    return rp.release_counts(spark, root)


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five tables (without search postings) as a new release and compare what can be read back."""
    root = release_root(spark, data_dir, kind="tables")
    pub, _ = rp.build_release(
        spark, feed(spark, data_dir), root, f"{data_dir.rstrip('/')}/{FEED_TABLE}.parquet", with_search=False, confirm=True
    )
    spark_rows = [(name, df.count()) for name, df in pub.release.tables().items()]
    return spark.createDataFrame(spark_rows, "table_name string, row_count bigint")


def publish_lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a release and look up every value along each of its lookup paths."""
    build_release(spark, data_dir)
    pub = published(spark, data_dir)
    return lookup.count_lookups(pub.release.tables(), pub.path)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build report of the folder's newest release."""
    return rp.read_report(spark, published(spark, data_dir).path)


def sql_over_release(spark: SparkSession, data_dir: str, text: str | None = None) -> DataFrame:
    """A user's SQL over the published tables; by default a ten-food preview."""
    return run_sql(spark, release(spark, data_dir), text)

