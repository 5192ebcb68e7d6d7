"""Runs against a scan of every lag over the whole text."""

from __future__ import annotations

import random

from nutrispark.llm.jobs import repeated_passages
from nutrispark.llm.periodic_runs import collapse, find_periodic_runs, periodic_runs


def plain_runs(words: list[str]) -> list[list[int]]:
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        i = 0
        while i + lag < len(words):
            start = i
            while i + lag < len(words) and words[i] == words[i + lag]:
                i += 1
            if i - start + lag >= max(24, 3 * lag):
                found.setdefault((start, i - start + lag), lag)
            i += 1
    return sorted(([start, length, lag] for (start, length), lag in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_scan_of_all_lags():
    rng, total = random.Random(5), 0
    for _ in range(1500):
        words: list[str] = []
        kinds = rng.choice([1, 2, 3, 5, 12])
        while len(words) < rng.randrange(1, 260):
            passage = [str(rng.randrange(kinds)) for _ in range(rng.randrange(1, 30))]
            words += (passage * rng.randrange(1, 8))[: rng.randrange(1, 200)]
            words += [str(rng.randrange(kinds * 5)) for _ in range(rng.randrange(9))]
        expected = plain_runs(words)
        runs = periodic_runs(words)
        assert runs.tolist() == expected
        dropped = {i for start, length, lag in expected for i in range(start + lag, start + length)}
        assert collapse(words, runs) == " ".join(w for i, w in enumerate(words) if i not in dropped)
        total += len(expected)
    assert total > 500


def test_odd_rows(spark):
    long = ["x"] + ["a", "b"] * 60_000 + ["y"]
    rows = [(1, None, "k"), (2, " \n", "k"), (3, "a\t a", "k"), (None, " ".join(long), "k"), (4, "a " * 24, "k"), (4, "a " * 24, "k")]
    found = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    result = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=str)
    assert result == sorted(
        [(1, [], ""), (2, [], ""), (3, [], "a a"), (None, [(1, 120_000, 2)], "x a b y"), (4, [(0, 24, 1)], "a"), (4, [(0, 24, 1)], "a")],
        key=str,
    )
    assert found.limit(0).collect() == []


def test_longest_run_for_its_period(spark):
    """The second passage repeats 12.5 times, the first 12 times; equal ones yield to the earlier."""
    passages = ["a b " * 12 + "x " + "c d " * 12 + "c", "a b " * 12 + "x " + "c d " * 12, "no run"]
    frame = spark.createDataFrame(list(enumerate(passages)), "doc_id int, text string")
    found = {r.doc_id: r for r in repeated_passages(frame).collect()}
    assert [found[0][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 25, 25, 2, 12_500]
    assert [found[1][c] for c in ("n_runs", "start", "exponent_milli")] == [2, 0, 12_000]
    assert found[2].n_runs == 0 and found[2].start is None and found[2].exponent_milli is None
