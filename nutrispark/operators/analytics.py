"""Nutrition analytics over a release: rankings, lookups, totals and comparisons.

Operators take the release tables (and user tables such as recipes or diary
entries) as DataFrames and return DataFrames. Facts are pre-aggregated per
food and nutrient before they meet user rows: a food measured thousands of
times then contributes one row per nutrient instead of fanning out, and the
aggregation combines map-side so a very frequent food never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutrispark.functions.text import ascii_lower, round_half_away, utrim
from nutrispark.operators.joins import broadcast_if_small, never_broadcast, with_dense_ids
from nutrispark.operators.normalize import Release
from nutrispark.operators.range_tree import node_of, range_nodes, span, tree_levels
from nutrispark.schema import (
    CARBOHYDRATE,
    ENERGY,
    FAT,
    PROTEIN,
    SODIUM,
    VITAMIN_C,
)


# --------------------------------------------------------------------------
# Building blocks


def nutrient_ids(rel: Release, names: list[str] | DataFrame) -> DataFrame:
    """Nutrients with one of ``names`` (a list, or a table's column ``name``): ``nutrient_id, name, unit``."""
    if isinstance(names, DataFrame):
        chosen = rel.nutrients.join(names, "name", "left_semi")
    else:
        chosen = rel.nutrients.where(F.col("name").isin(*names))
    return broadcast_if_small(chosen.select(F.col("id").alias("nutrient_id"), "name", "unit"))


def facts_of(rel: Release, foods: DataFrame) -> Release:
    """The release with only the facts of some foods (``food_id``)."""
    return rel._replace(food_nutrients=rel.food_nutrients.join(foods.select("food_id"), "food_id", "left_semi"))


def named_facts(rel: Release, names: list[str]) -> DataFrame:
    """Facts of nutrients with one of ``names``, with the nutrient's name and unit."""
    return rel.food_nutrients.join(nutrient_ids(rel, names), "nutrient_id").select(
        "food_id", "nutrient_id", "name", "unit", "value_per_100g"
    )


def food_nutrient_sums(rel: Release, names: list[str]) -> DataFrame:
    """Per (food, nutrient name, unit): sum of non-null values, null if none.

    Used where each fact is multiplied by a quantity and summed: the sum of
    ``value * grams`` over a food's facts equals ``grams * sum(value)``.
    """
    return named_facts(rel, names).groupBy("food_id", "name", "unit").agg(
        F.sum("value_per_100g").alias("value_sum")
    )


def food_nutrient_max(rel: Release, names: list[str]) -> DataFrame:
    """Per (food, nutrient name): the largest non-null value over all units."""
    return (
        named_facts(rel, names)
        .where(F.col("value_per_100g").isNotNull())
        .groupBy("food_id", "name")
        .agg(F.max("value_per_100g").alias("value"))
    )


def food_values(rel: Release, names: dict[str, str]) -> DataFrame:
    """One row per food with a column per nutrient: the largest non-null value.

    ``names`` maps output column to nutrient name. Foods without any of the
    nutrients do not appear; a missing nutrient is null.
    """
    per = food_nutrient_max(rel, list(names.values()))
    return per.groupBy("food_id").agg(
        *[F.max(F.when(F.col("name") == F.lit(n), F.col("value"))).alias(col) for col, n in names.items()]
    )


def nutrient_kinds(nutrients: DataFrame, *same: str) -> DataFrame:
    """Nutrients equal in some columns under one number: ``nutrient_id, kind`` and these columns."""
    kind = F.min("nutrient_id").over(Window.partitionBy(*same))
    return broadcast_if_small(nutrients.select("nutrient_id", kind.alias("kind"), *same))


def facts_by_kind(rel: Release, kinds: DataFrame) -> DataFrame:
    """Facts with a value, spread by food and kind of nutrient to as many tasks as a shuffle has.

    Most foods have one fact per nutrient, so that grouping facts where they are read
    would keep nearly all rows of a file in memory, however large it is. A food
    measured again and again is spread by its nutrients.
    """
    tasks = int(rel.food_nutrients.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = rel.food_nutrients.where(F.col("value_per_100g").isNotNull()).join(kinds, "nutrient_id")
    return known.select("food_id", "kind", "value_per_100g").repartition(tasks, "food_id", "kind")


def _category_names(rel: Release) -> DataFrame:
    return broadcast_if_small(rel.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")))


# --------------------------------------------------------------------------
# Shipped queries


def top_foods_by_nutrient(rel: Release, nutrient: str = PROTEIN, k: int = 10) -> DataFrame:
    """The k highest measurements of one nutrient, with the food's Chinese name.

    The top k is taken over facts first (a distributed top-k), then only those
    k rows are joined to foods.
    """
    top = (
        named_facts(rel, [nutrient])
        .orderBy(F.col("value_per_100g").desc_nulls_last(), "food_id", "nutrient_id")
        .limit(k)
    )
    names = rel.foods.select(F.col("id").alias("food_id"), "name_zh")
    return (
        F.broadcast(top)
        .join(names, "food_id")
        .orderBy(F.col("value_per_100g").desc_nulls_last(), "food_id")
        .select("name_zh", F.col("value_per_100g").alias("value"))
    )


def foods_by_name(rel: Release, term: str = "雞胸肉", k: int = 20) -> DataFrame:
    """Foods whose name_zh contains ``term`` (ASCII case ignored), with category."""
    hits = rel.foods.where(F.contains(ascii_lower(F.col("name_zh")), ascii_lower(F.lit(term))))
    return (
        hits.join(_category_names(rel), "category_id")
        .orderBy(F.col("code").asc_nulls_last(), "id")
        .limit(k)
        .select("code", "name_zh", "name_en", "category")
    )


def _profile(rel: Release, facts: DataFrame) -> DataFrame:
    nut = broadcast_if_small(rel.nutrients.select(F.col("id").alias("nutrient_id"), "name", "unit"))
    return facts.join(nut, "nutrient_id")


def food_profile_by_name(rel: Release, name: str | None = None) -> DataFrame:
    """Every fact of the foods with exactly this name_zh, in nutrient-id order.

    Without a name, the name of food id 1 is used; it is resolved by a join,
    not fetched to the driver.
    """
    if name is None:
        wanted = rel.foods.where(F.col("id") == F.lit(1)).select("name_zh")
    else:
        wanted = rel.foods.sparkSession.createDataFrame([(name,)], "name_zh string")
    ids = rel.foods.join(F.broadcast(wanted), "name_zh", "left_semi").select(F.col("id").alias("food_id"))
    facts = rel.food_nutrients.join(broadcast_if_small(ids), "food_id", "left_semi")
    return _profile(rel, facts).orderBy("nutrient_id").select("name", "value_per_100g", "unit")


def food_profile_by_id(rel: Release, food_id: int = 1) -> DataFrame:
    """Every fact of one food id with nutrient name and unit."""
    facts = rel.food_nutrients.where(F.col("food_id") == F.lit(food_id))
    return _profile(rel, facts).select("name", "value_per_100g", "unit")


def foods_by_nutrient_thresholds(
    rel: Release,
    min_protein: float = 20.0,
    max_fat: float = 5.0,
    k: int = 10,
) -> DataFrame:
    """High-protein, low-fat foods with a category, top k by protein."""
    wide = food_values(rel, {"protein": PROTEIN, "fat": FAT}).where(
        (F.col("protein") > F.lit(min_protein)) & (F.col("fat") < F.lit(max_fat))
    )
    foods = rel.foods.select(F.col("id").alias("food_id"), "name_zh", "category_id")
    return (
        wide.join(foods, "food_id")
        .join(_category_names(rel), "category_id")
        .orderBy(F.col("protein").desc(), "food_id")
        .limit(k)
        .select("name_zh", "category", "protein", "fat")
    )


def nutrients_by_name(rel: Release, term: str = "維生素") -> DataFrame:
    """Nutrients whose name contains ``term`` (ASCII case ignored), by name."""
    return (
        rel.nutrients.where(F.contains(ascii_lower(F.col("name")), ascii_lower(F.lit(term))))
        .orderBy("name", "id")
        .select("name", "unit")
    )


def category_food_counts(rel: Release) -> DataFrame:
    """Foods per category, largest first; empty categories show 0."""
    counts = rel.foods.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("food_count")
    )
    return (
        rel.categories.join(counts, rel.categories["id"] == counts["category_id"], "left")
        .select("name", F.coalesce("food_count", F.lit(0)).cast("bigint").alias("food_count"))
        .orderBy(F.col("food_count").desc(), "name")
    )


def foods_in_category(rel: Release, category: str = "肉類", k: int = 10) -> DataFrame:
    """The first k foods (by code) of the category with exactly this name."""
    cat = rel.categories.where(F.col("name") == F.lit(category)).select(F.col("id").alias("category_id"))
    return (
        rel.foods.join(F.broadcast(cat), "category_id", "left_semi")
        .orderBy(F.col("code").asc_nulls_last(), "id")
        .limit(k)
        .select("name_zh", "code")
    )


def top_foods_per_category(rel: Release, nutrient: str = PROTEIN, k: int = 3) -> DataFrame:
    """Top k foods of every category by one nutrient (ties by smaller food id).

    ``row_number() <= k`` lets Spark keep only each partition's local top k
    per category before the shuffle, so a huge category never reaches one
    task whole.
    """
    values = food_nutrient_max(rel, [nutrient]).select("food_id", "value")
    foods = rel.foods.where(F.col("category_id").isNotNull()).select(
        F.col("id").alias("food_id"), "name_zh", "category_id"
    )
    w = Window.partitionBy("category_id").orderBy(F.col("value").desc(), "food_id")
    ranked = (
        values.join(foods, "food_id")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
    )
    return ranked.join(_category_names(rel), "category_id").select(
        "category", F.col("rank").cast("int"), "food_id", "name_zh", "value"
    )


# --------------------------------------------------------------------------
# Recipes, meals, diaries


def recipe_totals(rel: Release, lines: DataFrame, names: list[str], edible: bool = False) -> DataFrame:
    """Per recipe and nutrient the unrounded total ``raw``, on edible portions if asked."""
    foods = rel.foods.select(F.col("id").alias("food_id"), F.col("name_zh").alias("ingredient"), "waste_rate")
    matched = lines.select("recipe_id", "ingredient", "grams").join(foods, "ingredient")
    grams = F.col("grams")
    if edible:
        grams = grams * (F.lit(1.0) - F.coalesce(F.col("waste_rate"), F.lit(0.0)) / F.lit(100.0))
    sums = food_nutrient_sums(rel, names)
    return (
        matched.select("recipe_id", "food_id", grams.alias("g"))
        .join(sums, "food_id")
        .groupBy("recipe_id", "name", "unit")
        .agg(F.sum(F.col("value_sum") * F.col("g") / F.lit(100.0)).alias("raw"))
    )


def _rounded(totals: DataFrame) -> DataFrame:
    return totals.select("recipe_id", "name", round_half_away("raw", 1).alias("value"), "unit")


def recipe_nutrition(rel: Release, lines: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Per recipe and nutrient: sum of value x grams / 100, one decimal.

    Ingredients match foods by exact name_zh; a name shared by two foods
    counts twice; unknown ingredients drop out.
    """
    return _rounded(recipe_totals(rel, lines, names or [ENERGY, PROTEIN, FAT]))


def recipe_edible_portion(rel: Release, lines: DataFrame, names: list[str] | None = None) -> DataFrame:
    """As :func:`recipe_nutrition` on grams reduced by the food's waste rate."""
    return _rounded(recipe_totals(rel, lines, names or [ENERGY, PROTEIN, FAT], edible=True))


def current_entries(log: DataFrame) -> DataFrame:
    """The latest version (by ``logged_at``) of every diary entry.

    ``max_by`` over a struct of the row is an aggregate, so a heavily resent
    entry is reduced map-side rather than sorted in one task.
    """
    cols = [c for c in log.columns if c != "entry_id"]
    latest = log.groupBy("entry_id").agg(F.max_by(F.struct(*cols), F.col("logged_at")).alias("r"))
    return latest.select("entry_id", *[F.col(f"r.{c}").alias(c) for c in cols])


DIARY_NUTRIENTS = [ENERGY, PROTEIN, FAT, CARBOHYDRATE, SODIUM]


def daily_totals(rel: Release, entries: DataFrame, names: list[str] | DataFrame | None = None) -> DataFrame:
    """Per person, day of eating and nutrient: sum of value x grams / 100.

    ``entries`` are current diary entries. Codes match exactly; the day is
    the calendar date of the local ``eaten_at``.
    """
    foods = rel.foods.select(F.col("id").alias("food_id"), "code")
    kinds = nutrient_kinds(nutrient_ids(rel, names or DIARY_NUTRIENTS), "name", "unit")
    sums = rel.food_nutrients.join(kinds, "nutrient_id").groupBy("food_id", "kind").agg(F.sum("value_per_100g").alias("value"))
    # An entry meets all nutrients of its food in one row, and is spread to its day before they get rows of their own.
    tasks = int(rel.foods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_food = sums.groupBy("food_id").agg(F.map_from_entries(F.collect_list(F.struct("kind", "value"))).alias("sums"))
    eaten = (
        entries.select("user_id", F.to_date("eaten_at").alias("day"), "code", "grams")
        .join(foods, "code")
        .join(per_food, "food_id")
        .select("user_id", "day", "grams", "sums")
        .repartition(tasks, "user_id", "day")
    )
    totals = (
        eaten.select("user_id", "day", "grams", F.explode("sums").alias("kind", "value"))
        .groupBy("user_id", "day", "kind")
        .agg(F.sum(F.col("value") * F.col("grams") / F.lit(100.0)).alias("total"))
    )
    named = kinds.where(F.col("kind") == F.col("nutrient_id")).select("kind", F.col("name").alias("nutrient"), "unit")
    return totals.join(named, "kind").select("user_id", "day", "nutrient", "unit", "total")


def daily_intake(rel: Release, log: DataFrame, names: list[str] | DataFrame | None = None) -> DataFrame:
    """Daily nutrient totals per person from the diary's current entries."""
    return daily_totals(rel, current_entries(log), names)


def macro_ratio(daily: DataFrame) -> DataFrame:
    """Energy shares of protein, fat and carbohydrate at 4/9/4 kcal per gram."""

    def grams_of(n: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("nutrient") == F.lit(n), F.col("total"))), F.lit(0.0))

    per_day = daily.groupBy("user_id", "day").agg(
        grams_of(PROTEIN).alias("p"), grams_of(FAT).alias("f"), grams_of(CARBOHYDRATE).alias("c")
    )
    e = F.lit(4.0) * F.col("p") + F.lit(9.0) * F.col("f") + F.lit(4.0) * F.col("c")

    def share(factor: float, col: str) -> Column:
        return F.when(e != F.lit(0.0), F.lit(factor) * F.col(col) / e)

    return per_day.select(
        "user_id",
        "day",
        share(400.0, "p").alias("protein_pct"),
        share(900.0, "f").alias("fat_pct"),
        share(400.0, "c").alias("carb_pct"),
    )


MEAL_NUTRIENTS = [ENERGY, PROTEIN, FAT, CARBOHYDRATE]


def meal_totals(rel: Release, items: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Per meal and nutrient: sum over matched items of value x grams / 100.

    ``items`` holds ``meal_id, food_id, grams`` (one food per item).
    """
    sums = food_nutrient_sums(rel, names or MEAL_NUTRIENTS)
    return (
        items.join(sums, "food_id")
        .groupBy("meal_id", F.col("name").alias("nutrient"), "unit")
        .agg(F.sum(F.col("value_sum") * F.col("grams") / F.lit(100.0)).alias("total"))
    )


# --------------------------------------------------------------------------
# Labels, ranges, comparisons


def verify_labels(rel: Release, declared: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Declared label values against the mean measured value (pass within tolerance)."""
    labels = declared.select(
        "label_id", utrim("code").alias("code"), utrim("nutrient").alias("nutrient"), "declared"
    ).distinct()
    wanted_codes = labels.select("code").distinct()
    foods = rel.foods.join(wanted_codes, "code", "left_semi").select(F.col("id").alias("food_id"), "code")
    nut = rel.nutrients.select(F.col("id").alias("nutrient_id"), F.col("name").alias("nutrient"))
    nut = nut.join(labels.select("nutrient").distinct(), "nutrient", "left_semi")
    measured = (
        facts_of(rel, foods).food_nutrients.where(F.col("value_per_100g").isNotNull())
        .join(broadcast_if_small(nut), "nutrient_id")
        .groupBy("food_id", "nutrient")
        .agg(F.sum("value_per_100g").alias("s"), F.count("value_per_100g").alias("n"))
        .join(foods, "food_id")
        .groupBy("code", "nutrient")
        .agg((F.sum("s") / F.sum("n")).alias("measured"))
    )
    diff = F.col("declared") - F.col("measured")
    status = (
        F.when(F.col("declared").isNull() | F.col("measured").isNull(), F.lit("unknown"))
        .when(F.abs(diff) <= F.lit(tolerance) * F.abs(F.col("measured")), F.lit("pass"))
        .otherwise(F.lit("fail"))
    )
    return labels.join(measured, ["code", "nutrient"], "left").select(
        "label_id", "code", "nutrient", "declared", "measured", diff.alias("diff"), status.alias("status")
    )


def foods_in_nutrient_range(
    rel: Release,
    nutrient: str = SODIUM,
    low: float | None = None,
    high: float | None = 120.0,
    category: str | None = None,
) -> DataFrame:
    """Foods whose largest value of one nutrient lies in [low, high)."""
    values = food_nutrient_max(rel, [nutrient]).select("food_id", "value")
    if low is not None:
        values = values.where(F.col("value") >= F.lit(low))
    if high is not None:
        values = values.where(F.col("value") < F.lit(high))
    foods = rel.foods.select(F.col("id").alias("food_id"), "code", "name_zh", "category_id")
    out = values.join(foods, "food_id").join(_category_names(rel), "category_id", "left")
    if category is not None:
        out = out.where(F.col("category") == F.lit(category))
    return out.select("food_id", "code", "name_zh", "category", "value")


COMPARE_COLUMNS = {
    "energy": ENERGY,
    "protein": PROTEIN,
    "fat": FAT,
    "carbohydrate": CARBOHYDRATE,
    "sodium": SODIUM,
}


def compare_foods(rel: Release, requests: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """One row per requested (request, code): largest value of each nutrient.

    Every requested code appears, known or not; only requested codes are
    aggregated.
    """
    columns = columns or COMPARE_COLUMNS
    asked = (
        requests.select("request_id", utrim("code").alias("code"))
        .where(F.col("code").isNotNull() & (F.col("code") != F.lit("")))
        .distinct()
    )
    foods = rel.foods.join(asked.select("code").distinct(), "code", "left_semi").select(
        F.col("id").alias("food_id"), "code"
    )
    per_code = (
        food_nutrient_max(facts_of(rel, foods), list(columns.values()))
        .join(foods, "food_id")
        .groupBy("code")
        .agg(*[F.max(F.when(F.col("name") == F.lit(n), F.col("value"))).alias(c) for c, n in columns.items()])
    )
    return asked.join(per_code, "code", "left").select("request_id", "code", *columns.keys())


COOKING_KEYWORDS = ["水煮", "清蒸", "油炸", "烘烤", "乾燥", "生"]
COOKING_NUTRIENTS = [ENERGY, PROTEIN, FAT, VITAMIN_C]


def cooking_method(keywords: list[str]) -> Column:
    """The first keyword found in name_zh or description (case matters), else null."""
    out = F.lit(None).cast("string")
    for kw in reversed(keywords):
        hit = F.contains(F.col("name_zh"), F.lit(kw)) | F.coalesce(
            F.contains(F.col("description"), F.lit(kw)), F.lit(False)
        )
        out = F.when(hit, F.lit(kw)).otherwise(out)
    return out


def cooking_method_impact(
    rel: Release,
    keywords: list[str] | None = None,
    baseline: str = "生",
    names: list[str] | None = None,
) -> DataFrame:
    """Mean nutrient values per cooking method and their difference to a baseline."""
    keywords = keywords or COOKING_KEYWORDS
    methods = rel.foods.select(F.col("id").alias("food_id"), cooking_method(keywords).alias("method")).where(
        F.col("method").isNotNull()
    )
    per_food = (
        named_facts(rel, names or COOKING_NUTRIENTS)
        .where(F.col("value_per_100g").isNotNull())
        .groupBy("food_id", "name")
        .agg(F.sum("value_per_100g").alias("s"), F.count("value_per_100g").alias("n"))
    )
    stats = (
        per_food.join(methods, "food_id")
        .groupBy("method", F.col("name").alias("nutrient"))
        .agg((F.sum("s") / F.sum("n")).alias("mean_value"), F.count(F.lit(1)).alias("foods"))
    )
    base = stats.where(F.col("method") == F.lit(baseline)).select(
        "nutrient", F.col("mean_value").alias("base_mean")
    )
    return stats.join(base, "nutrient", "left").select(
        "method",
        "nutrient",
        "mean_value",
        F.col("foods").cast("bigint"),
        (F.col("mean_value") - F.col("base_mean")).alias("delta"),
    )


def category_nutrient_profile(rel: Release) -> DataFrame:
    """Per category, nutrient name and unit: foods measured, mean, min, max."""
    kinds = nutrient_kinds(rel.nutrients.withColumnRenamed("id", "nutrient_id"), "name", "unit")
    per_food = (
        facts_by_kind(rel, kinds)
        .groupBy("food_id", "kind")
        .agg(
            F.sum("value_per_100g").alias("s"),
            F.count("value_per_100g").alias("n"),
            F.min("value_per_100g").alias("lo"),
            F.max("value_per_100g").alias("hi"),
        )
    )
    foods = rel.foods.where(F.col("category_id").isNotNull()).select(F.col("id").alias("food_id"), "category_id")
    per_category = (
        per_food.join(never_broadcast(foods), "food_id")
        .groupBy("category_id", "kind")
        .agg(
            F.count(F.lit(1)).alias("foods"), F.sum("s").alias("s"), F.sum("n").alias("n"),
            F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        )
    )
    names = kinds.where(F.col("kind") == F.col("nutrient_id")).select("kind", F.col("name").alias("nutrient"), "unit")
    return per_category.join(_category_names(rel), "category_id").join(names, "kind").select(
        "category", "nutrient", "unit", "foods",
        (F.col("s") / F.col("n")).alias("mean_value"), F.col("lo").alias("min_value"), F.col("hi").alias("max_value"),
    )


def nutrient_wide_matrix(rel: Release) -> DataFrame:
    """One row per measured food with a map of nutrient name to largest value.

    Facts are reduced to one value per (food, name) before the per-food
    collection, so each map holds at most one entry per nutrient name.
    """
    kinds = nutrient_kinds(rel.nutrients.withColumnRenamed("id", "nutrient_id"), "name")
    names = kinds.where(F.col("kind") == F.col("nutrient_id")).select("kind", "name")
    largest = facts_by_kind(rel, kinds).groupBy("food_id", "kind").agg(F.max("value_per_100g").alias("v"))
    tasks = int(rel.foods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    maps = largest.repartition(tasks, "food_id").join(names, "kind").groupBy("food_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "v"))).alias("nutrients")
    )
    foods = rel.foods.select(F.col("id").alias("food_id"), "code", "name_zh")
    return maps.join(never_broadcast(foods), "food_id").select("food_id", "code", "name_zh", "nutrients")


# --------------------------------------------------------------------------
# Search-driven scenarios

FUZZY_NUTRIENTS = [ENERGY, PROTEIN, FAT, CARBOHYDRATE]


def fuzzy_food_lookup(
    rel: Release, matches: DataFrame, names: list[str] | None = None
) -> DataFrame:
    """Every matching food of every term with its facts of the chosen nutrients.

    ``matches`` holds (term_id, food_id) pairs from the batch search.
    Repeated facts repeat; foods without such a fact give no rows.
    """
    facts = named_facts(rel, names or FUZZY_NUTRIENTS)
    foods = never_broadcast(rel.foods.select(F.col("id").alias("food_id"), "name_zh"))
    # Facts come last: a food with very many is then split by adaptive execution.
    return (
        matches.join(foods, "food_id")
        .join(facts, "food_id")
        .select("term_id", "food_id", "name_zh", F.col("name").alias("nutrient"), "unit", "value_per_100g")
    )


def label_foods(rel: Release, labels: DataFrame, postings: DataFrame) -> DataFrame:
    """Pick one food per distinct trimmed label: ``label, food_id``.

    Exact name_zh first (smallest id), then the shortest name_zh containing
    the label (then smallest id), then an exact code (smallest id). Case
    matters. Labels are deduplicated before matching, so a popular dish is
    matched once however many meals show it.
    """
    from nutrispark.operators.search import match_terms

    distinct = labels.select(F.col("label").alias("term")).distinct().withColumn("term_id", F.col("term"))
    foods = rel.foods
    exact = foods.groupBy(F.col("name_zh").alias("label")).agg(F.min("id").alias("exact_id"))
    by_code = foods.where(F.col("code").isNotNull()).groupBy(F.col("code").alias("label")).agg(
        F.min("id").alias("code_id")
    )
    contained = (
        match_terms(distinct, foods, postings, long_fields=["name_zh"], short_fields=["name_zh"], case_sensitive=True)
        .join(never_broadcast(foods.select(F.col("id").alias("food_id"), F.char_length("name_zh").alias("len"))), "food_id")
        .groupBy(F.col("term_id").alias("label"))
        .agg(F.min_by("food_id", F.struct("len", "food_id")).alias("contains_id"))
    )
    return (
        distinct.select(F.col("term").alias("label"))
        .join(exact, "label", "left")
        .join(contained, "label", "left")
        .join(by_code, "label", "left")
        .select("label", F.coalesce("exact_id", "contains_id", "code_id").alias("food_id"))
        .where(F.col("food_id").isNotNull())
    )


def meal_from_labels(
    rel: Release, meal_labels: DataFrame, postings: DataFrame, names: list[str] | None = None
) -> DataFrame:
    """Match recognised dish labels to foods and total each meal's nutrients."""
    items = meal_labels.select("meal_id", utrim("label").alias("label"), "grams").where(
        F.col("label").isNotNull() & (F.col("label") != F.lit(""))
    )
    picked = label_foods(rel, items.select("label"), postings)
    matched = never_broadcast(items).join(picked, "label").select("meal_id", "food_id", "grams")
    return meal_totals(rel, matched, names)


def _requested_anchors(rel: Release, requests: DataFrame, values: DataFrame) -> DataFrame:
    asked = requests.select("request_id", utrim("code").alias("code")).where(F.col("code").isNotNull())
    foods = rel.foods.select(F.col("id").alias("food_id"), "code", "category_id")
    return (
        asked.join(foods, "code")
        .join(values, "food_id")
        .dropDuplicates(["request_id", "food_id"])
        .withColumnRenamed("food_id", "anchor_id")
    )


def _first_codes(cands: DataFrame, keys: list[str], keep: int, order: list[str] | None = None) -> DataFrame:
    """Candidates restricted, per value of ``keys``, to the foods of the first ``keep`` codes.

    For any anchor, its top k in ``order`` (by default, food id) among candidates
    sharing the same key values come from the first k+1 codes (by their first
    food in that order), since at most one of those codes is the anchor's own.
    That also holds if only a first part of the order suits the anchor. The row-number filter lets
    Spark keep a local top per key before the shuffle.
    """
    per_code = cands.groupBy(*keys, "code").agg(F.min(F.struct(*(order or ["food_id"]))).alias("first"))
    w = Window.partitionBy(*keys).orderBy("first", "code")
    kept = per_code.withColumn("r", F.row_number().over(w)).where(F.col("r") <= F.lit(keep))
    return cands.join(kept.select(*keys, "code"), [*keys, "code"], "left_semi")


def similar_foods(
    rel: Release,
    requests: DataFrame,
    nutrient: str = PROTEIN,
    tolerance: float = 2.0,
    k: int = 5,
    same_category: bool = False,
) -> DataFrame:
    """For each requested food, the k foods nearest in one nutrient within a tolerance.

    The distinct values are numbered in order, and a food is compared with those of
    its own value and of the k values to either side. Foods of one code share their
    measurements, so each of these other values has a food of another code: the
    nearest k are among them, however densely the values lie.
    """
    values = food_nutrient_max(rel, [nutrient]).select("food_id", "value")
    foods = rel.foods.select(F.col("id").alias("food_id"), "code", "category_id")
    keys = ["category_id", "value"] if same_category else ["value"]
    cands = values.join(foods, "food_id").where(F.col(keys[0]).isNotNull())
    places = with_dense_ids(cands.select(*keys).distinct(), [F.col(c) for c in keys], "place")
    cands = _first_codes(cands, keys, k + 1).join(places, keys)
    asked = _requested_anchors(rel, requests, values)
    # A food that many requests name is matched once.
    anchors = asked.dropDuplicates(["anchor_id"]).join(places, keys).select(
        "anchor_id", F.col("code").alias("a_code"), F.col("category_id").alias("a_cat"), F.col("value").alias("a_value"),
        F.explode(F.sequence(F.col("place") - k, F.col("place") + k)).alias("place"),
    )
    diff = F.col("value") - F.col("a_value")
    near = (F.abs(diff) <= F.lit(tolerance)) & ~F.col("code").eqNullSafe(F.col("a_code"))
    if same_category:
        near = near & (F.col("category_id") == F.col("a_cat"))
    pairs = anchors.join(cands, "place").where(near).select("anchor_id", "food_id", diff.alias("diff"))
    w = Window.partitionBy("anchor_id").orderBy(F.abs("diff"), "food_id")
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .join(asked.select("request_id", "anchor_id"), "anchor_id")
        .select("request_id", "anchor_id", F.col("rank").cast("int"), "food_id", "diff")
    )


def _protein_ranges(bounds: DataFrame, places: DataFrame, levels: list[int]) -> DataFrame:
    """Tree nodes that hold the places within reach of each ``a_protein``, and whether they lie ``above`` it.

    Values so close to the tolerance that rounding decides are looked up one by one.
    """
    at = bounds.join(places, "protein").groupBy("a_protein").agg(
        *(F.max(F.when(F.col("bound") == name, F.col("place"))).alias(name) for name in ("least", "low", "own", "high", "most"))
    )

    def part(first: Column, last: Column, above: bool) -> Column:
        return F.struct(first.alias("first"), last.alias("last"), F.lit(above).alias("above"))

    parts = F.concat(
        F.transform(span(F.col("least"), F.col("low") - 1), lambda place: part(place, place, False)),
        F.array(part(F.col("low"), F.col("own") - 1, False), part(F.col("own"), F.col("high"), True)),
        F.transform(span(F.col("high") + 1, F.col("most")), lambda place: part(place, place, True)),
    )
    ranges = at.select("a_protein", F.explode(parts).alias("part")).select("a_protein", "part.*")
    return ranges.select(
        "a_protein", "above", F.explode(range_nodes(F.col("first"), F.col("last"), levels)).alias("at")
    ).select("a_protein", "above", "at.*")


def healthier_alternatives(
    rel: Release, requests: DataFrame, tolerance: float = 2.0, k: int = 5
) -> DataFrame:
    """Foods with similar protein and strictly less fat, best k per requested food.

    Protein values are numbered in order, and a tree over them keeps the k + 1 codes
    with the least fat of every node, among equals those nearest to its lower end and
    to its upper end. A request merges the few nodes that make up its range, however
    many foods lie in it.
    """
    values = food_values(rel, {"protein": PROTEIN, "fat": FAT}).where(
        F.col("protein").isNotNull() & F.col("fat").isNotNull()
    )
    foods = rel.foods.select(F.col("id").alias("food_id"), "code")
    cands = _first_codes(values.join(foods, "food_id"), ["protein"], k + 1, ["fat", "food_id"])
    asked = _requested_anchors(rel, requests, values)

    own = F.col("protein")
    rounding = F.lit(tolerance * 1e-9) + F.abs(own) * 1e-15
    ends = {
        "least": own - tolerance - rounding,
        "low": F.least(own, own - tolerance + rounding),
        "own": own,
        "high": F.greatest(own, own + tolerance - rounding),
        "most": own + tolerance + rounding,
    }
    bound = F.explode(F.array(*(F.struct(F.lit(n).alias("bound"), v.alias("protein")) for n, v in ends.items())))
    bounds = asked.select("protein").distinct().select(own.alias("a_protein"), bound.alias("at")).select("a_protein", "at.*")
    places = with_dense_ids(cands.select("protein").union(bounds.select("protein")).distinct(), [own], "place")
    levels = tree_levels(places.agg(F.max("place")).first()[0] or 0)

    nodes = F.array(*(F.struct(F.lit(n).alias("level"), node_of(F.col("place"), n).alias("node")) for n in levels))
    in_nodes = (
        cands.join(places, "protein")
        .withColumn("at", F.explode(nodes))
        .withColumn("above", F.explode(F.array(F.lit(True), F.lit(False))))
        .select("food_id", "code", "protein", "fat", "at.*", "above", F.when(F.col("above"), F.col("place")).otherwise(-F.col("place")).alias("away"))
    )
    summaries = _first_codes(in_nodes, ["level", "node", "above"], k + 1, ["fat", "away", "food_id"])
    # A food that many requests name is matched once.
    anchors = asked.dropDuplicates(["anchor_id"]).select(
        "anchor_id", F.col("code").alias("a_code"), F.col("protein").alias("a_protein"), F.col("fat").alias("a_fat")
    )
    pdiff = F.abs(F.col("protein") - F.col("a_protein"))
    pairs = (
        anchors.join(_protein_ranges(bounds, places, levels), "a_protein")
        .join(summaries, ["level", "node", "above"])
        .where((pdiff <= F.lit(tolerance)) & (F.col("fat") < F.col("a_fat")) & ~F.col("code").eqNullSafe(F.col("a_code")))
    )
    w = Window.partitionBy("anchor_id").orderBy("fat", pdiff, "food_id")
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .join(asked.select("request_id", "anchor_id"), "anchor_id")
        .select("request_id", "anchor_id", F.col("rank").cast("int"), "food_id", "protein", "fat")
    )
