"""Find and collapse periodic runs: stretches of text that repeat the same words.

A run of period q holds words that equal those q places later, at least three
periods and ``MIN_LENGTH`` words long. So each of its words occurs in it three
times or more. Words that are rarer in their segment of the text split it, which
makes others rare in turn, until the segments are stable. What survives is scanned
for lags at which it repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")

MIN_PERIODS = 3
MIN_LENGTH = 24

# Splitting goes on while a round drops more than this share of the words. The scan
# is exact for any segment, so an odd text that loses a word at a time costs no more.
_LEAST_DROP = 0.01

RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"


def surviving_segments(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each segment whose words all occur often enough in it."""
    kept = np.arange(len(ids))
    words = int(ids.max(initial=0)) + 1
    dropped = len(kept)
    while len(kept):
        starts = np.concatenate([[0], np.flatnonzero(np.diff(kept) > 1) + 1])
        sizes = np.diff(np.append(starts, len(kept)))
        if dropped <= _LEAST_DROP * len(kept):
            yield from ((int(kept[at]), int(kept[at]) + int(size)) for at, size in zip(starts, sizes) if size >= MIN_LENGTH)
            return
        segment = np.repeat(np.arange(len(sizes)), sizes)
        _, word, counts = np.unique(segment * words + ids[kept], return_inverse=True, return_counts=True)
        lasting = (counts[word] >= MIN_PERIODS) & (sizes[segment] >= MIN_LENGTH)
        dropped = len(kept) - np.count_nonzero(lasting)
        kept = kept[lasting]


def _block_names(ids: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: names of all blocks of 2**k words; equal blocks share a name."""
    names = [np.unique(ids, return_inverse=True)[1]]
    while 2 << len(names) - 1 <= len(ids):
        half, size = names[-1], 1 << len(names) - 1
        pairs = half[:-size] * len(ids) + half[size:]
        names.append(np.unique(pairs, return_inverse=True)[1])
    return names


def scan_lags(ids: np.ndarray) -> np.ndarray:
    """All runs of a segment, as rows of start, length and period.

    A run of period q holds two equal blocks of q words side by side, the first
    at a multiple of q. Only these places are compared, about n log n for all lags,
    and matches are extended to both sides in steps of halving size.
    """
    n, names, found = len(ids), _block_names(ids), [np.empty((0, 3), np.int64)]
    for k in range((n // MIN_PERIODS).bit_length()):
        lags = np.arange(1 << k, min(2 << k, n // MIN_PERIODS + 1))
        blocks = n // lags - 1
        lag = np.repeat(lags, blocks)
        at = (np.arange(len(lag)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * lag
        rest = at + lag - (1 << k)
        equal = (names[k][at] == names[k][at + lag]) & (names[k][rest] == names[k][rest + lag])
        lag, first = lag[equal], at[equal]
        last = first + lag
        for size, name in reversed([(1 << j, name) for j, name in enumerate(names)]):
            # Out of range, a place is compared with itself and the step not taken.
            fits = last + lag + size <= n
            i = np.where(fits, last, 0)
            last = last + size * (fits & (name[i] == name[np.where(fits, i + lag, 0)]))
            fits = first >= size
            i = np.where(fits, first - size, 0)
            first = first - size * (fits & (name[i] == name[np.where(fits, i + lag, 0)]))
        found.append(np.stack([first, last - first + lag, lag], 1))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(MIN_LENGTH, MIN_PERIODS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also repeats at multiples of its period; the smallest counts.
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1), axis=1)]


def periodic_runs(words: list[str]) -> np.ndarray:
    """All runs of a text's words, as rows of start, length and period, in this order."""
    if len(words) < MIN_LENGTH:
        return np.empty((0, 3), np.int64)
    ids = pd.factorize(np.array(words, object))[0]
    runs = [scan_lags(ids[start:end]) + (start, 0, 0) for start, end in surviving_segments(ids)]
    runs = np.concatenate([np.empty((0, 3), np.int64), *runs])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[str], runs: np.ndarray) -> str:
    """The words joined by spaces, each run reduced to its first period."""
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return " ".join(words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)) if len(runs) else " ".join(words)


def find_periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row; columns of these names are replaced.

    ``runs`` lists start (word number), length and period of each run, by start and
    period. ``collapsed`` is the text with single spaces and without the words that a
    run repeats. Null texts have no words. Other columns, repeated rows included,
    pass through.
    """

    @F.pandas_udf(f"runs {RUNS_TYPE}, collapsed string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = _WORDS.findall(text)
            runs = periodic_runs(words)
            listed = [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()]
            rows.append((listed, collapse(words, runs)))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(*kept, found(text).alias("found")).select(*kept, "found.runs", "found.collapsed")
