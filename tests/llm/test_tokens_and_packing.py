"""Token files round trip, word-wise encoding equals whole texts, packings are valid and tight."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nutrispark.llm import jobs
from nutrispark.llm.packing import best_fit, pack, pack_pieces
from nutrispark.llm.token_files import read_token_files, write_token_files
from nutrispark.llm.tokens import TextEncoder

TEXTS = [
    "It's  two\n\n spaces.\tTabs\r\nand we'll see!! (ok)", "x y  z  ", "é é ÀB İstanbul ΣΑΣ ²3 a1b2", " ", "\n", "a", "don't.'s 's", "<|endoftext|> <s>",
    "word.word,word;word", "  lead", "trail  \n", "日本語 です。", "a_b-c/d\\e", "1,234.5 apples", "end\n", "ẞ ß straße. \x1f \x85 x", "ab́ ç.", "x" * 3000,
]


@pytest.mark.parametrize("names_are_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoding_equals_whole_texts(spark, small_dir, name, names_are_text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole, words = Tokenizer.from_file(path), TextEncoder(path, names_are_text=names_are_text)
    if names_are_text:
        whole.encode_special_tokens = True
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect() if r.text]
    texts += [r.html for r in spark.read.parquet(f"{small_dir}/pages.parquet").limit(60).collect()]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(5, "five"), (None, "no id"), (3, None), (9, ""), (5, "again"), (-4, "long " * 50_000)]
    shards = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path), path, 2)
    found = sorted(read_token_files(spark, shards).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, -4, 3, 5, 5, 9]
    whole, start = Tokenizer.from_file(path), 0
    for row, text in zip(found, ["no id", "long " * 50_000, "", "again", "five", ""]):
        ids = whole.encode(text, add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert read_token_files(spark, write_token_files(spark.createDataFrame(rows, "doc_id long, text string").limit(0), str(tmp_path), path, 2)).count() == 0


def test_packing_is_valid_and_tight():
    rng = np.random.default_rng(0)
    for lengths in (rng.integers(1, 2049, 3000), np.full(50, 2048), np.array([1]), rng.integers(300, 1100, 3000)):
        bins = pack(lengths, 2048)
        fills = np.bincount(bins, lengths)
        assert fills.max() <= 2048 and fills.min() > 0
        assert len(fills) <= best_fit(lengths, 2048).max() + 1
        # No packing can do better than these two bounds.
        least = max(-(-lengths.sum() // 2048), (lengths > 1024).sum(), -(-len(lengths) // (2048 // lengths.min())))
        assert len(fills) <= 1.02 * least + 1


def test_local_search_empties_bins():
    """Best fit needs three sequences here; two are enough."""
    lengths = np.array([44, 24, 24, 22, 21, 17, 8, 6, 6])[:9] * 10
    capacity = int(lengths.sum() // 2 + 10)
    assert pack(lengths, capacity).max() + 1 == 2


def check_packed(rows, capacity=2048):
    place = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == place.get(row.sequence_id, 0)
        place[row.sequence_id] = row.offset + row.length
    assert max(place.values()) <= capacity
    return len(place)


def test_whole_tables(spark, data_root):
    word, byte = (Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f"{n}.json")) for n in ("word_bpe_49k", "byte_bpe_50k"))
    for folder in ("sf0.01", "odd"):
        docs = sorted(spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect())
        rows = jobs.packed_documents(spark, f"{data_root}/{folder}").collect()
        expected, total = [], 0
        for doc in docs:
            ids = np.array(word.encode(doc.text or "", add_special_tokens=False).ids + [0], "<u4")
            total += len(ids)
            for i in range(0, len(ids), 2048):
                expected.append((doc.doc_id, i // 2048, i, len(ids[i : i + 2048]), zlib.crc32(ids[i : i + 2048].tobytes())))
        assert sorted(tuple(r)[:5] for r in rows) == expected
        assert check_packed(rows) <= 1.05 * total / 2048 + 1
        start, expected = 0, []
        for doc in docs:
            ids = np.array(byte.encode(doc.text or "", add_special_tokens=False).ids + [2], "<u4")
            expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
            start += len(ids)
        assert sorted(map(tuple, jobs.document_token_files(spark, f"{data_root}/{folder}").collect())) == expected


def test_groups_and_clashing_columns(spark):
    pieces = spark.range(5000).select("id", (F.col("id") % 700 + 1).alias("length"), F.lit("x").alias("offset"))
    rows = pack_pieces(pieces, 2048, group_pieces=1000).collect()
    assert sorted(r.id for r in rows) == list(range(5000))
    assert check_packed(rows) <= 5000 * 350.5 / 2048 + 10
    assert pack_pieces(pieces.limit(0), 2048).count() == 0


def test_large_ids_beside_nulls(spark, tmp_path):
    ids = [2**60 + 1, None, 2**60 + 3, -(2**60) - 1]
    docs = spark.createDataFrame([(i, "a b") for i in ids], "doc_id long, text string")
    byte = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert {r.doc_id for r in read_token_files(spark, write_token_files(docs, str(tmp_path), byte, 2)).collect()} == set(ids)
    packed = jobs.pack_documents(docs)
    assert {r.doc_id for r in packed.collect()} == set(ids) and packed.schema["doc_id"].dataType.simpleString() == "bigint"
