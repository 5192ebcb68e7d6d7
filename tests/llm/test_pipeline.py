"""Each pipeline stage by itself, on odd rows, and all of them on an empty table."""

from __future__ import annotations

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra int"

# A benchmark item made up for the test.
ITEM = "The quick brown fox jumps over the lazy dog while seven small ducks watch from the old bridge."


def docs(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, text, lang, "s", None, 1) for i, text, lang in rows], SCHEMA)


def kept(frame) -> list[tuple]:
    assert frame.columns == cp.COLUMNS
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_documents_stay_if_no_language_is_known(spark, folder):
    rows = [(1, "some words", None), (2, None, None)]
    assert kept(cp.keep_known_languages(spark, docs(spark, rows), folder)) == [(1, "some words"), (2, None)]


def test_unknown_languages_go(spark, folder):
    rows = [(1, "the cat and the dog " * 9, "en"), (2, "el gato y el perro " * 9, "es"), (3, "the dog", None), (4, "12 34", None), (5, None, "en")]
    assert [i for i, _ in kept(cp.keep_known_languages(spark, docs(spark, rows), folder))] == [1, 2, 3]


def test_near_duplicates_are_decided_by_row(spark, folder):
    """Different texts may share an id or have none; equal rows keep one."""
    one, two, three = ("".join(f"{w}{i} " for i in range(60)) for w in "abc")
    rows = [(7, one, "en"), (7, two, "en"), (9, two, "en"), (7, one, "en"), (None, three, "en"), (None, one + "b", "en"), (12, three, "en")]
    found = kept(cp.drop_near_duplicates(spark, docs(spark, rows), folder))
    assert len(found) in (3, 4) and {t for _, t in found} >= {two, three} and (9, two) not in found and (12, three) not in found


def test_leaks_without_an_id_go(spark, folder):
    rows = [(None, "Read this: " + ITEM, "en"), (None, "clean", "en"), (3, ITEM, "en"), (3, "also clean", "en")]
    assert kept(cp.drop_benchmark_leaks(spark, docs(spark, rows), folder)) == [(3, "also clean"), (None, "clean")]


def test_empty_table(spark, folder):
    docs(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert cp.run(spark, folder).collect() == []
