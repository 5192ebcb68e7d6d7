"""Held-out accuracy, codeword distances and odd texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from nutrispark.llm import jobs
from nutrispark.llm.language_id import codewords, identify_languages, train_language_model


@pytest.mark.parametrize("languages", [2, 4, 7, 12, 40])
def test_codewords_are_far_apart(languages):
    codes = codewords(languages)
    distances = (codes[:, None] != codes[None]).sum(axis=2)[np.triu_indices(languages, 1)]
    assert distances.min() >= (1 if languages == 2 else codes.shape[1] / 4)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    found = jobs.document_languages(spark, folder).collect()
    assert len(found) == len(docs)
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1
    judged = [r for r in found if r.held_out and docs[r.doc_id].lang and r.lang_pred != "und"]
    assert np.mean([r.lang_pred == docs[r.doc_id].lang for r in judged]) > 0.98


def test_odd_texts(spark):
    """Sentences made up for the test."""
    labelled = spark.createDataFrame([("the house is on the hill", "en"), ("das haus ist auf dem berg", "de"), (None, "xx"), ("nobody knows", None)], "text string, lang string")
    model = train_language_model(labelled)
    assert model.languages == ["de", "en"]
    texts = [None, "", "12 !?", "the hill", "DAS HAUS", "das haus " * 40_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    found = [(r.lang_pred, r.ambiguous and r.score == 0) for r in identify_languages(docs, model).orderBy("doc_id").collect()]
    assert found == [("und", True)] * 3 + [("en", False), ("de", False), ("de", False)]
    nothing = train_language_model(labelled.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    one = train_language_model(labelled.filter("lang = 'en'"))
    assert identify_languages(docs, one).filter("lang_pred = 'en'").count() == 3


def test_a_filter_on_the_language_does_not_identify_texts_twice(spark):
    """Sentences made up for the test."""
    labelled = spark.createDataFrame([("the house is on the hill", "en"), ("das haus ist auf dem berg", "de")], "text string, lang string")
    found = identify_languages(labelled, train_language_model(labelled)).filter("lang_pred != 'de'")
    assert [r.lang_pred for r in found.collect()] == ["en"]
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
