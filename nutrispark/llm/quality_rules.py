"""Quality filtering with thresholds that follow each language and source.

Text measures are computed once; mergeable quantile sketches of them give every
group of language and source its own limits, against which its documents are
judged. The fewer texts a group has, the more its limits lean on merged sketches of
its language and the whole corpus. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrispark.llm.storage import materialize

SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# A measure is out of bounds beyond its group's median plus or minus FENCE times
# the distance from the median to the 25 % or 75 % quantile, which junk moves only
# once it fills a quarter of the group. Each measure has a least distance, so that
# a group of nearly equal texts still allows for some.
FENCE = 6.0
LEAST_SPREAD = {"mean_word_chars": 0.5, "symbols_per_word": 0.05, "dup_lines_per_word": 0.02}

# A quarter of a small group can be junk by chance. A group of this many texts has as
# much weight as the wider one it belongs to; the weight grows with the square of them.
EVEN_TEXTS = 50

# Word lengths differ so much by language that they never take the whole corpus's limits.
BY_LANGUAGE = {"mean_word_chars"}


def words_of(text: Column) -> Column:
    """Runs of a text without ASCII white space; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _repeat_words(words: Column) -> Column:
    """Words that lie in five-word windows occurring twice or more.

    Windows are compared by 64-bit hash. Sorting (hash, place) pairs brings equal
    windows together; each window then covers the words up to the next one, five
    at most.
    """
    last = F.size(words) - WINDOW_WORDS
    hashes = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS)))
    )

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(
            pairs,
            lambda p: _let(
                F.sort_array(
                    F.transform(
                        F.filter(
                            p,
                            lambda x, k: (F.get(p, k + 1)["h"] == x["h"]) | (F.get(p, k - 1)["h"] == x["h"]),
                        ),
                        lambda x: x["i"],
                    )
                ),
                lambda at: F.aggregate(
                    F.transform(at, lambda a, k: F.least(F.get(at, k + 1) - a, F.lit(WINDOW_WORDS))),
                    F.lit(0).cast("long"),
                    lambda total, x: total + x,
                ),
            ),
        )

    count = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))
    return F.when(last > 0, count).otherwise(F.lit(0)).cast("long")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add word, symbol, repeated-line and repeated-word counts of the whole text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.withColumn("words", words_of(F.col(text_col))).withColumn("lines", lines)
    return measured.select(
        *docs.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).alias("n_repeat_words"),
    )


def group_limits(measured: DataFrame, measures: list[str]) -> DataFrame:
    """Lower and upper limit of each measure for each ``lang`` and ``source``.

    They come from quantile sketches. A group's quantiles are averaged with those of
    its language, and these with the whole corpus's except for the measures in
    ``BY_LANGUAGE``, by a weight that rises smoothly with the number of texts.
    """
    sketches = materialize(
        measured.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in measures)
        ),
        "quality_sketches",
    )
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in measures)]
    ranks = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))

    def points(level: DataFrame, prefix: str, *keys: Column) -> DataFrame:
        quantiles = (F.kll_sketch_get_quantile_double(m, ranks).alias(f"{prefix}_{m}") for m in measures)
        squared = F.col("n").cast("double") ** 2
        return level.select(*keys, (squared / (squared + EVEN_TEXTS**2)).alias(f"{prefix}_weight"), *quantiles)

    own = points(sketches, "own", F.col("lang"), F.col("source"))
    language = points(sketches.groupBy("lang").agg(*merged), "language", F.col("lang").alias("same_lang"))
    corpus = points(sketches.groupBy(F.lit(True)).agg(*merged), "corpus")
    levels = own.join(F.broadcast(language), F.col("lang").eqNullSafe(F.col("same_lang"))).crossJoin(F.broadcast(corpus))

    def averaged(m: str, level: str, wider: Column) -> Column:
        weight = F.col(f"{level}_weight")
        return F.zip_with(f"{level}_{m}", wider, lambda own, other: weight * own + (1 - weight) * other)

    def limits(m: str) -> list[Column]:
        wider = F.col(f"language_{m}") if m in BY_LANGUAGE else averaged(m, "language", F.col(f"corpus_{m}"))
        low, mid, high = (F.get(averaged(m, "own", wider), F.lit(i)) for i in range(3))
        least = F.lit(LEAST_SPREAD.get(m, 0.0))
        return [
            (mid - FENCE * F.greatest(mid - low, least)).alias(f"{m}_low"),
            (mid + FENCE * F.greatest(high - mid, least)).alias(f"{m}_high"),
        ]

    return levels.select("lang", "source", *(c for m in measures for c in limits(m)))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every document.

    ``docs`` has the id and text columns, ``lang`` and ``source``. Returns the id,
    the counts of ``text_measures``, ``base_failed`` (under ten words, or over a
    fifth of them in repeated five-word windows) and ``kept``: not failed, and
    within the limits of its language and source in word length, symbols and
    repeated lines. Null text has no words and fails; null languages and sources
    form groups of their own; repeated rows are judged alike.
    """
    per_word = {
        "mean_word_chars": F.col("word_chars") / F.col("n_words"),
        "symbols_per_word": F.col("n_symbols") / F.col("n_words"),
        "dup_lines_per_word": F.col("n_dup_lines") / F.col("n_words"),
    }
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), "lang", "source")
    measured = materialize(text_measures(slim).drop("text").withColumn("base_failed", failed), "text_measures")
    # Limits come from documents that pass the base rules.
    rated = measured.select("*", *(F.when(F.col("n_words") > 0, c).alias(m) for m, c in per_word.items()))
    limits = group_limits(rated.filter("not base_failed"), list(per_word)).select(
        F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), "*"
    ).drop("lang", "source")
    within = reduce(
        lambda a, b: a & b, (F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high")) for m in per_word)
    )
    same = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    return rated.join(limits, same, "left").select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"),
    )
