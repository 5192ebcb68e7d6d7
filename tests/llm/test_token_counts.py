"""Spliced encodings against those of whole texts."""

from __future__ import annotations

import os
import random

import pytest

from nutrispark.llm.token_counts import SplicingEncoder, count_tokens

WORDS = ["the", "ing", " ", "  ", "\n", "é", "中", "𝟘", "▁", "Ab", "</s>", "\x00"]


@pytest.fixture(scope="module")
def model():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("chunk, overlap", [(7, 1), (40, 4), (100, 30)])
def test_spliced_ids_equal_whole_text(model, chunk, overlap):
    rng = random.Random(chunk)
    encoder = SplicingEncoder(model, chunk, overlap)
    assert encoder.splices
    texts = ["".join(rng.choice(WORDS) for _ in range(rng.randrange(150))) for _ in range(300)]
    texts += ["".join(rng.choice("aben ") for _ in range(rng.randrange(400))) for _ in range(300)]
    # Chunks of one repeated letter share no token at first, so the overlap grows.
    texts += [letter * n for letter in "a =中" for n in (6, 41, 80, 333)]
    for text in texts:
        assert encoder.encode(text).tolist() == encoder.model.encode(text)


def test_odd_rows(spark, model):
    long = "one two three " * 20_000
    rows = [(1, None, 7), (2, "", 7), (2, "", 7), (None, "a b", 7), (2**60 + 1, long, 7)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens long"), model, 2)
    whole = len(SplicingEncoder(model).model.encode(long))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 0, 0, False), (2, 0, 0, False), (2, 0, 0, False), (None, 3, 2, False), (2**60 + 1, len(long), whole, True)], key=str
    )
    assert found.limit(0).collect() == []
