"""Text measures against a plain count, and limits that follow each group."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from nutrispark.llm import jobs
from nutrispark.llm.quality_rules import group_limits, judge_quality


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n = len(words)
    failed = n < 10 or 100 * len(covered) > 20 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def test_measures_of_odd_texts(spark):
    texts = [
        None, "", " \n\t ", "one", "a b c d e a b c d e", "x " * 30, "a b c d e f " * 2, "p q r s t u\np q r s t u\n\n \n", "#1 é<b>&\u00a0|\x1f *",
        "a a a a a b c d e f g h i j k a a a a a", "word " * 60_000, "a b c d e f g h i a b c d e x y z a b c d e", "a b c d e",
    ]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: tuple(r[n] for n in NAMES) for r in judge_quality(docs).collect()}
    assert found == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_whole_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
        expected = sorted((r.doc_id, *plain_measures(r.text)) for r in docs.collect())
        found = jobs.document_quality(spark, f"{data_root}/{folder}")
        assert sorted(tuple(r) for r in found.select("doc_id", *NAMES).collect()) == expected
        assert found.filter("kept and base_failed").count() == 0
        assert found.filter("kept").count() > 0.8 * found.filter("not base_failed").count()


def test_limits_follow_the_group(spark):
    """What is normal in one source is out of bounds in another."""
    plain = " ".join(f"word{i}" for i in range(40))
    marked = " ".join(f"w{i}**" for i in range(40))
    rows = [(i, plain, "en", "books") for i in range(60)] + [(100 + i, marked, "en", "forum") for i in range(60)]
    rows.append((999, marked, "en", "books"))
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept.pop(999)
    assert all(kept.values())


def test_junk_does_not_set_the_limits(spark):
    """A fifth of a large group and most of a small one are deliberately corrupted texts, made up for the test."""
    plain = " ".join(f"word{i}" for i in range(40))
    junk = " ".join(f"wo{i}&&&" for i in range(40))
    long_words = " ".join(f"{i}" * 30 for i in range(10, 50))
    rows = [(i, junk if i % 5 == 0 else plain, "en", "web") for i in range(100)]
    rows += [(100 + i, plain if i == 1 else junk, "en", "tiny") for i in range(5)]
    rows += [(200 + i, plain if i == 1 else junk, "fr", "tiny") for i in range(5)]
    rows += [(300 + i, long_words, "th", "tiny") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in judge_quality(docs).filter("kept").collect()}
    assert kept == {i for i, text, _, _ in rows if text != junk}


def test_limits_move_smoothly_with_the_size_of_a_group(spark):
    """One more text moves a growing source's limit a little, from the corpus's to its own."""
    def limit(n: int) -> float:
        rows = [("en", "web", 0.0)] * 2000 + [("en", "forum", 2.0)] * n
        limits = group_limits(spark.createDataFrame(rows, "lang string, source string, symbols_per_word double"), ["symbols_per_word"])
        return limits.filter("source = 'forum'").first().symbols_per_word_high

    found = [limit(n) for n in (1, 48, 49, 50, 51, 400)]
    assert found == sorted(found)
    assert found[0] < 0.4 and found[-1] > 2
    assert max(b - a for a, b in zip(found[1:4], found[2:5])) < 0.05


def test_empty_table(spark):
    out = judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string"))
    assert out.agg(F.count("*")).first()[0] == 0
