"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

A BK-tree hangs every code below its parent on an edge labelled with their
Hamming distance. A search for codes within a radius r of a query that lies at
distance d from a node need only follow the edges labelled d - r to d + r.

The trees are sharded so that no search has to visit all of them: two codes
that differ in at most r bits agree on one of r + 1 bit ranges, so each range
and value is one shard, and a code is looked up in its own r + 1 shards only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrispark.llm.components import connected_components
from nutrispark.llm.storage import materialize

HASH_SEED = 42

# Codes of one shard that meet in one task; larger shards are cut into blocks.
BLOCK = 4096

# Pairs of a query and a tree's nodes looked at together.
SEARCH_PAIRS = 4_000_000

CELL = ["band", "bits", "block_a", "block_b"]


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def simhash_column(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column.

    A-Z are lower-cased, words are runs without ASCII white space, and every
    shingle counts as often as it occurs. A text with fewer words than a
    shingle is one shingle.
    """

    @F.pandas_udf("long")
    def codes(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return codes(text)


def build_trees(codes: np.ndarray, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BK-trees over ``codes``, one for each number in ``tree`` (0, 1, 2, ...).

    Returns the root of each tree, and all edges as sorted keys (parent's
    position times 65 plus distance) with the child at each key. All trees grow
    together, one level at a time: the first code of a group becomes its node,
    the others are grouped anew by their distance to it.
    """
    left, group = np.arange(len(codes)), tree.astype(np.int64)
    levels: list[tuple[np.ndarray, np.ndarray]] = []
    while len(left):
        order = np.argsort(group, kind="stable")
        left, group = left[order], group[order]
        first = np.concatenate(([True], group[1:] != group[:-1]))
        heads = left[first]
        levels.append((group[first], heads))
        parent = heads[np.cumsum(first) - 1][~first]
        left = left[~first]
        group = parent * 65 + np.bitwise_count(codes[left] ^ codes[parent])
    if not levels:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    keys = np.concatenate([k for k, _ in levels[1:]] or [np.empty(0, np.int64)])
    children = np.concatenate([h for _, h in levels[1:]] or [np.empty(0, np.int64)])
    order = np.argsort(keys)
    return levels[0][1], keys[order], children[order]


def search_trees(
    codes: np.ndarray, queries: np.ndarray, starts: np.ndarray, keys: np.ndarray, children: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, node) of positions in ``codes`` within ``radius`` bits.

    ``starts`` is the root at which each query begins.
    """
    query, node = queries, starts
    while len(query):
        distance = np.bitwise_count(codes[query] ^ codes[node]).astype(np.int64)
        near = distance <= radius
        yield query[near], node[near]
        low = np.searchsorted(keys, node * 65 + np.maximum(distance - radius, 0))
        high = np.searchsorted(keys, node * 65 + np.minimum(distance + radius, 64), side="right")
        count = high - low
        ends = np.cumsum(count)
        step = np.arange(ends[-1]) - np.repeat(ends - count, count)
        query, node = np.repeat(query, count), children[np.repeat(low, count) + step]


def _join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of a[i] and b[i] for every i; a group is its smallest position."""
    while True:
        one, two = group[a], group[b]
        if np.array_equal(one, two):
            return group
        least = np.minimum(one, two)
        np.minimum.at(group, one, least)
        np.minimum.at(group, two, least)
        while not np.array_equal(group, group[group]):
            group = group[group]


def link_groups(codes: np.ndarray, tree: np.ndarray, radius: int) -> np.ndarray:
    """For each code the first position of its group of linked codes in the same tree."""
    roots, keys, children = build_trees(codes, tree)
    group = np.arange(len(codes))
    pairs = np.cumsum(np.bincount(tree)[tree]) // SEARCH_PAIRS
    for queries in np.split(group.copy(), np.flatnonzero(np.diff(pairs)) + 1):
        for a, b in search_trees(codes, queries, roots[tree[queries]], keys, children, radius):
            group = _join_groups(group, a, b)
    return group


def _whole_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches so that no cell is cut."""
    rest = None
    for frame in frames:
        if frame.empty:
            continue
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = (frame[CELL] == frame[CELL].iloc[-1]).all(axis=1).to_numpy()
        yield frame[~last]
        rest = frame[last]
    if rest is not None:
        yield rest


def fingerprint_links(fingerprints: DataFrame, max_bits: int, block: int = BLOCK) -> DataFrame:
    """Edges ``a``, ``b`` that join fingerprints differing in at most ``max_bits`` bits.

    ``fingerprints`` holds each ``fingerprint`` (long) once. Within a shard every
    group of linked fingerprints gives one star of edges instead of all its
    pairs: components stay as they are, and the result is never larger than
    the shards. A shard of more than ``block`` codes is cut into blocks, and
    each pair of blocks meets in a task of its own.
    """
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    bands = [
        F.struct(
            F.lit(i).alias("band"),
            F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"),
        )
        for i, (low, high) in enumerate(zip(cuts, cuts[1:]))
    ]
    if max_bits == 0:
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*bands)).alias("shard")).select(
        "fingerprint", "shard.*"
    )
    shared = keyed.groupBy("band", "bits").agg(F.count("*").alias("codes")).filter("codes > 1")
    cells = (
        keyed.join(shared, ["band", "bits"])
        .withColumn("blocks", F.ceil(F.col("codes") / block))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "fingerprint",
            "band",
            "bits",
            F.least("own", "other").alias("block_a"),
            F.greatest("own", "other").alias("block_b"),
        )
    )

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_cells(frames):
            if frame.empty:
                continue
            codes = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            tree = frame.groupby(CELL, sort=False).ngroup().to_numpy()
            group = link_groups(codes, tree, max_bits)
            linked = group != np.arange(len(group))
            signed = codes.view(np.int64)
            yield pd.DataFrame({"a": signed[linked], "b": signed[group[linked]]})

    return cells.repartition(*CELL).sortWithinPartitions(*CELL).mapInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Returns the id column, ``fingerprint`` (long) and ``component_id``, the
    smallest id reachable over links of at most ``max_bits`` bits. Every input
    row gives one row, repeated ids included. Texts without words, null ones
    among them, have fingerprint zero and link like any other. A null id gets
    its component's smallest id, which is null only if all its ids are null.
    """
    coded = materialize(
        docs.select(F.col(id_col), simhash_column(F.col(text_col), shingle_words).alias("fingerprint")), "simhash"
    )
    # Copies share a fingerprint, so only distinct fingerprints are searched.
    distinct = materialize(coded.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprints")
    components = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    placed = distinct.join(components, distinct.fingerprint == components.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(least, "component").select("fingerprint", "component_id")
    return coded.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
