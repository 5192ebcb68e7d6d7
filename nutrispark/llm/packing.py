"""Pack tokenised documents into training sequences of a fixed length.

Documents are first placed best-fit, longest first. A local search then exchanges
one document for one, or two for one, between sequences with free space, so that
fuller ones fill up and emptier ones drain, and moves the last documents out.
Every step increases the sum of squared fills, until sequences are empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrispark.llm.tokens import WORDS_KEPT, text_encoder

# Documents whose ids are handed to Spark at a time.
BATCH_DOCS = 1000

# Pieces packed together by one task.
GROUP_PIECES = 40_000


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_kept: int = WORDS_KEPT,
    names_are_text: bool = False,
) -> DataFrame:
    """Ids of each text and ``end_id``, cut every ``capacity`` ids.

    Returns the id column, ``piece`` from 0, ``start`` (ids of the document before
    the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    Null texts are empty and give one piece with the end id. Each Python worker
    remembers the ids of ``words_kept`` words; fewer take less memory and more time.
    Names of special tokens inside a text give these tokens, unless ``names_are_text``.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer, words_kept, names_are_text)
        end, size = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for frame in (f.iloc[i : i + BATCH_DOCS] for f in frames for i in range(0, len(f), BATCH_DOCS)):
            doc, piece, ids = [], [], []
            for i, text in zip(frame["id"], frame["text"]):
                encoded = encoder.encode(text) + end
                parts = [encoded[at : at + size] for at in range(0, len(encoded), size)]
                doc.extend([i] * len(parts))
                piece.extend(range(len(parts)))
                ids.extend(parts)
            out = pd.DataFrame({"id": pd.Series(doc, dtype=object), "piece": piece, "ids": ids})
            out["start"] = out["piece"] * capacity
            out["length"] = [len(x) // 4 for x in ids]
            yield out[["id", "piece", "start", "length", "ids"]]

    # Ids pass through Python as text: beside a null, pandas would round large numbers.
    pieces = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        cut, "id string, piece int, start long, length long, ids binary"
    )
    return pieces.select(F.col("id").cast(kind).alias(id_col), "piece", "start", "length", "ids")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each length: longest first, into the fullest bin that has room."""
    bins = np.empty(len(lengths), np.int64)
    # Bins by free space; bit i of ``spaces`` is set if some bin has i free.
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, count = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = spaces >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen, count = capacity, count, count + 1
        bins[i] = chosen
        left = space - length
        if left:
            by_space[left].append(chosen)
            spaces |= 1 << left
    return bins


def _groups(pieces: np.ndarray) -> list[list[int]]:
    """Every one and every two of some pieces."""
    found = pieces.tolist()
    return [[p] for p in found] + [[p, q] for i, p in enumerate(found) for q in found[i + 1 :]]


def _fill(lengths: np.ndarray, bins: np.ndarray, free: np.ndarray, taker: int) -> bool:
    """Fill up bin ``taker`` by one exchange with an emptier bin.

    One or two of its pieces go for a single longer one, chosen to leave the least
    space. The taker was the fuller bin, so the sum of squared fills grows.
    """
    best, chosen = 0, None
    emptier = free[bins] > free[taker]
    for group in _groups(np.flatnonzero(bins == taker)):
        size = lengths[group].sum()
        fits = np.flatnonzero(emptier & (lengths > size + best) & (lengths <= size + free[taker]))
        if len(fits):
            piece = fits[lengths[fits].argmax()]
            best, chosen = lengths[piece] - size, (group, piece)
    if chosen is None:
        return False
    group, piece = chosen
    other = bins[piece]
    bins[group], bins[piece] = other, taker
    free[taker] -= best
    free[other] += best
    return True


def _move_out(lengths: np.ndarray, bins: np.ndarray, free: np.ndarray, giver: int) -> bool:
    """Empty bin ``giver`` into the free space of others, or leave it as it is."""
    space, places = free.copy(), []
    space[giver] = -1
    own = np.flatnonzero(bins == giver)
    for piece in own[np.argsort(-lengths[own])]:
        room = np.flatnonzero(space >= lengths[piece])
        if not len(room):
            return False
        target = room[space[room].argmin()]
        space[target] -= lengths[piece]
        places.append((piece, target))
    for piece, target in places:
        bins[piece] = target
    free[:] = space
    return True


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Improve a packing by local search until no more bins can be emptied.

    Exchanges gather the free space of all bins in a few, whose pieces then move
    out. The search ends when a round over all bins has emptied none, or when
    less than one bin's space is free, which no packing can improve.
    """
    bins = bins.copy()
    free = capacity - np.bincount(bins, lengths).astype(np.int64)
    emptied = True
    while emptied and free[free > 0].sum() >= capacity:
        for taker in np.argsort(free, kind="stable"):
            while free[taker] > 0 and _fill(lengths, bins, free, taker):
                pass
        emptied = False
        # An emptied bin has -1 free: nothing may move back into it.
        for giver in np.argsort(-free, kind="stable"):
            if free[giver] <= 0 or not _move_out(lengths, bins, free, giver):
                break
            emptied = True
    return bins


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each length, from 0 without gaps."""
    bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
    return np.unique(bins, return_inverse=True)[1]


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Pieces are dealt evenly into groups of at most about ``group_pieces``, each
    packed on its own: that leaves at most one badly filled sequence per group.
    Offsets in a sequence run from 0 without gaps. Other columns pass through,
    equal rows included; columns of the two names are replaced.
    """
    rows = pieces.drop("sequence_id", "offset")
    groups = max(1, math.ceil(rows.count() / group_pieces))
    columns = rows.columns

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [f for f in frames if len(f)]
        if not parts:
            return
        frame = pd.concat(parts, ignore_index=True)
        lengths = frame["length"].to_numpy(np.int64)
        bins = pack(lengths, capacity)
        frame["sequence_id"] = (TaskContext.get().partitionId() << 32) + bins
        frame["offset"] = frame.groupby("sequence_id")["length"].cumsum() - lengths
        yield frame[[*columns, "sequence_id", "offset"]]

    # Beside a null, pandas would round large numbers, so they are handed over as text.
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    large = [name for name, kind in kinds.items() if kind == "bigint" and name != "length"]
    schema = ", ".join(f"`{name}` {'string' if name in large else kind}" for name, kind in kinds.items())
    placed = rows.withColumns({name: F.col(f"`{name}`").cast("string") for name in large}).repartition(groups)
    found = placed.mapInPandas(place, f"{schema}, sequence_id long, offset long")
    return found.withColumns({name: F.col(f"`{name}`").cast("long") for name in large})
