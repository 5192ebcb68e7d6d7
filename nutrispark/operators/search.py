"""Substring search over food and nutrient names through trigram postings.

A posting is (id, field, gram): a three-character window of the lower-cased
field. Every trigram of a term must be posted for a field that contains the
term, so postings narrow the candidates; each candidate is then confirmed
against the field itself, because holding all grams does not prove a
substring (``1111`` holds the grams of ``11111``).

Batches of terms are joined, never looped: each term probes the postings of
its rarest gram only, which keeps candidate pairs close to the true matches
even when a gram is shared by a large share of all foods.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.functions.text import char_ngrams

FOOD_SEARCH_FIELDS = ["name_zh", "name_en", "alias"]


def food_postings(foods: DataFrame) -> DataFrame:
    """Trigram postings of foods: ``food_id, field, gram``, one row per distinct triple."""
    long = foods.select(F.col("id").alias("food_id"), *FOOD_SEARCH_FIELDS).unpivot(
        ["food_id"], FOOD_SEARCH_FIELDS, "field", "value"
    )
    return long.select(
        "food_id", "field", F.explode(char_ngrams(F.lower("value"), 3)).alias("gram")
    )


def nutrient_postings(nutrients: DataFrame) -> DataFrame:
    """Trigram postings of nutrient names: ``nutrient_id, gram``."""
    return nutrients.select(
        F.col("id").alias("nutrient_id"), F.explode(char_ngrams(F.lower("name"), 3)).alias("gram")
    )


def term_frame(spark: SparkSession, term: str | None) -> DataFrame:
    """One search term as a one-row table, so single searches reuse the batch plan."""
    return spark.createDataFrame([(0, term)], "term_id bigint, term string")


def _rarest_gram_candidates(
    terms: DataFrame, postings: DataFrame, id_col: str, key_cols: list[str]
) -> DataFrame:
    """Postings of each term's rarest trigram: ``term_id, lterm, <key_cols>``.

    ``terms`` has ``term_id`` and the lower-cased ``lterm`` (3+ characters).
    Postings are first cut down to grams that some term holds; gram
    frequencies are counted on that cut, with map-side combining.
    """
    term_grams = terms.select("term_id", "lterm", F.explode(char_ngrams("lterm", 3)).alias("gram"))
    wanted = term_grams.select("gram").distinct()
    relevant = postings.join(wanted, "gram", "left_semi")
    freq = relevant.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    rarest = (
        term_grams.join(freq, "gram")
        .groupBy("term_id", "lterm")
        .agg(F.min_by("gram", F.struct("df", "gram")).alias("gram"))
    )
    return rarest.join(relevant, "gram").select("term_id", "lterm", *key_cols)


def match_terms(
    terms: DataFrame,
    foods: DataFrame,
    postings: DataFrame,
    long_fields: list[str] | None = None,
    short_fields: list[str] | None = None,
    case_sensitive: bool = False,
) -> DataFrame:
    """All (term_id, food_id) pairs where the term occurs in a food name field.

    Terms of one or two characters are matched against ``short_fields``
    through an equi-join on the fields' 1- and 2-character windows; longer
    terms against ``long_fields`` through the postings. Without
    ``case_sensitive`` both sides are lower-cased (Unicode); with it the
    lower-cased postings still select candidates, which are then confirmed
    with exact case. Terms are used untrimmed and literally; null and empty
    terms match nothing. Each pair appears once.
    """
    long_fields = long_fields or FOOD_SEARCH_FIELDS
    short_fields = short_fields or ["name_zh"]
    t = terms.select("term_id", "term", F.lower("term").alias("lterm")).where(
        F.col("term").isNotNull() & (F.char_length("term") > 0)
    )
    cmp = "term" if case_sensitive else "lterm"
    is_short = F.char_length("term") < 3
    short = t.where(is_short & (F.char_length(cmp) <= 2))
    long_terms = t.where(~is_short | (F.char_length(cmp) > 2)).withColumn(
        "fields",
        F.when(is_short, F.array(*[F.lit(f) for f in short_fields])).otherwise(
            F.array(*[F.lit(f) for f in long_fields])
        ),
    )

    def norm(c: str):
        return F.col(c) if case_sensitive else F.lower(c)

    fields = foods.select(F.col("id").alias("food_id"), *sorted(set(long_fields) | set(short_fields))).unpivot(
        ["food_id"], sorted(set(long_fields) | set(short_fields)), "field", "value"
    )
    windows = (
        fields.where(F.col("field").isin(*short_fields))
        .select("food_id", norm("value").alias("v"))
        .select("food_id", F.explode(F.array_union(char_ngrams("v", 1), char_ngrams("v", 2))).alias(cmp))
    )
    short_hits = short.join(windows, cmp).select("term_id", "food_id")

    cands = _rarest_gram_candidates(long_terms, postings, "food_id", ["food_id", "field"])
    confirmed = (
        cands.join(long_terms.select("term_id", "term", "fields"), "term_id")
        .where(F.array_contains("fields", F.col("field")))
        .join(fields, ["food_id", "field"])
        .where(F.contains(norm("value"), F.col(cmp)))
        .select("term_id", "food_id")
    )
    return short_hits.unionByName(confirmed).distinct()


def match_foods(terms: DataFrame, foods: DataFrame, postings: DataFrame) -> DataFrame:
    """Search-term matches: short terms in name_zh, longer ones in any name field.

    Case-insensitive by Unicode lower-casing; each (term_id, food_id) once.
    Terms of one or two characters scan the Chinese name; three or more use
    the trigram postings of name_zh, name_en and alias.
    """
    return match_terms(terms, foods, postings)


def per_text(terms: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``find`` gives for ``terms``, found once for each distinct text.

    People search for the same things, so a large batch has far fewer texts than
    terms. The rows of a text are copied to its terms last, and are never shuffled then.
    """
    terms = terms.where(F.col("term").isNotNull())
    found = find(terms.select(F.col("term").alias("term_id"), "term").distinct()).withColumnRenamed("term_id", "text")
    asked = terms.groupBy(F.col("term").alias("text")).agg(F.collect_set("term_id").alias("ids"))
    rest = [c for c in found.columns if c != "text"]
    return found.join(F.broadcast(asked), "text").select(F.explode("ids").alias("term_id"), *rest)


def match_nutrients(terms: DataFrame, nutrients: DataFrame, postings: DataFrame) -> DataFrame:
    """All (term_id, nutrient_id) pairs for terms of three or more characters."""
    t = terms.select("term_id", F.lower("term").alias("lterm")).where(
        F.col("term").isNotNull() & (F.char_length("term") >= 3)
    )
    cands = _rarest_gram_candidates(t, postings, "nutrient_id", ["nutrient_id"])
    names = nutrients.select(F.col("id").alias("nutrient_id"), F.lower("name").alias("lname"))
    return (
        cands.join(names, "nutrient_id")
        .where(F.contains(F.col("lname"), F.col("lterm")))
        .select("term_id", "nutrient_id")
        .distinct()
    )


def _postings_of(spark: SparkSession, term: str | None, postings: DataFrame) -> DataFrame:
    """Postings of a term's own grams; the filter reaches the scan, which skips other grams."""
    grams = term_frame(spark, term).select(char_ngrams(F.lower("term"), 3)).first()[0]
    return postings.where(F.col("gram").isin(*(grams or [])))


def search_foods(spark: SparkSession, term: str | None, foods: DataFrame, postings: DataFrame) -> DataFrame:
    """Foods whose name_zh, name_en or alias contains a term of 3+ characters."""
    t = term_frame(spark, term).where(F.char_length("term") >= 3)
    hits = match_foods(t, foods, _postings_of(spark, term, postings)).select(F.col("food_id").alias("id"))
    return foods.join(hits, "id", "left_semi").select("id", "code", "name_zh", "name_en", "alias")


def search_nutrients(spark: SparkSession, term: str | None, nutrients: DataFrame, postings: DataFrame) -> DataFrame:
    """Nutrients whose name contains a term of 3+ characters."""
    hits = match_nutrients(term_frame(spark, term), nutrients, _postings_of(spark, term, postings)).select(
        F.col("nutrient_id").alias("id")
    )
    return nutrients.join(hits, "id", "left_semi").select("id", "name", "unit")


def search_short_term(spark: SparkSession, term: str | None, foods: DataFrame, postings: DataFrame) -> DataFrame:
    """Foods matching a term of any length: short terms scan name_zh only."""
    if not term or len(term) >= 3:
        return search_foods(spark, term, foods, postings).select("id", "code", "name_zh")
    return foods.where(F.contains(F.lower("name_zh"), F.lower(F.lit(term)))).select("id", "code", "name_zh")
