"""Fingerprints and components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from nutrispark.llm import jobs
from nutrispark.llm.components import connected_components
from nutrispark.llm.simhash_dedup import fingerprint_links, link_groups, near_duplicates


def plain_simhash(text: str | None, size: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes: list, linked) -> dict:
    """Smallest reachable node of each, by trying every pair."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if least[b] < least[a] and linked(a, b):
                    least[a], changed = least[b], True
    return least


def test_link_groups_equal_all_pairs():
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(6)]
    codes = sorted({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(30)})
    tree = [rng.randrange(3) for _ in codes]
    tree = np.unique(tree, return_inverse=True)[1]
    found = link_groups(np.array(codes, np.uint64), tree, 2)
    expected = plain_components(
        list(range(len(codes))), lambda a, b: tree[a] == tree[b] and (codes[a] ^ codes[b]).bit_count() <= 2
    )
    assert found.tolist() == [expected[i] for i in range(len(codes))]


@pytest.mark.parametrize("block", [3, 4096])
def test_links_join_the_right_fingerprints(spark, block):
    rng = random.Random(2)
    base = rng.getrandbits(63)
    codes = sorted({base ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(62)) for _ in range(60)} | {0, 1, 3, 7})
    frame = spark.createDataFrame([(c,) for c in codes], "fingerprint long")
    parts = {r.node: r.component for r in connected_components(fingerprint_links(frame, 2, block)).collect()}
    expected = plain_components(codes, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {c: parts.get(c, c) for c in codes} == expected


def test_odd_texts(spark):
    rows = [
        (5, None), (3, " \n"), (9, "A b"), (4, "a\tB"), (7, "one two three four"), (7, "one two three four"),
        (None, "one two three four"), (11, "x " * 50_000),
    ]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 2).collect()
    assert len(out) == len(rows)
    group = {(r.doc_id): r.component_id for r in out}
    assert group == {5: 3, 3: 3, 9: 4, 4: 4, 7: 7, None: 7, 11: 11}
    assert all(r.fingerprint == 0 for r in out if r.doc_id in (3, 5))


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 3, 2).count() == 0


def test_whole_table(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    codes = {i: plain_simhash(t) for i, t in texts.items()}
    found = {r.doc_id: r for r in jobs.near_duplicate_documents(spark, small_dir).collect()}
    assert {i: f"{c:016x}" for i, c in codes.items()} == {i: r.fingerprint for i, r in found.items()}
    pairs = {(a, b) for a in set(codes.values()) for b in set(codes.values()) if (a ^ b).bit_count() <= 2}
    expected = plain_components(sorted(codes), lambda a, b: (codes[a], codes[b]) in pairs)
    assert expected == {i: r.component_id for i, r in found.items()}
    assert len(set(expected.values())) < len(expected)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    out = connected_components(spark.createDataFrame(edges, "a long, b long"))
    parts = {r.node: r.component for r in out.collect()}
    assert out.count() == len(parts)
    assert parts == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a string, b string")).agg(F.count("*")).first()[0] == 0
