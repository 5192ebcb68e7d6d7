"""Manifests against trees built level by level from sorted rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from nutrispark.llm import merkle_manifest as mm
from nutrispark.llm.jobs import verified_documents

ROWS = "source string, doc_id long, leaf string"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha(*below[i : i + 3]) for i in range(0, len(below), 3)])
    return levels


def plain_proof(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        first = place // 3 * 3
        steps.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
        place //= 3
    return steps


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: plain_tree([r[2] for r in groups[n]]) for n in names}
    top = plain_tree([trees[n][-1][0] for n in names])
    return [
        (*row, slot, trees[n][-1][0], top[-1][0], plain_proof(trees[n], slot) + plain_proof(top, place))
        for place, n in enumerate(names)
        for slot, row in enumerate(groups[n])
    ]


def manifest(spark, rows: list[tuple]) -> list[tuple]:
    found = mm.merkle_manifest(spark.createDataFrame(rows, ROWS), "source", "doc_id", "leaf").collect()
    return [(r.source, r.doc_id, r.leaf, r.slot, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in found]


def by_text(rows) -> list:
    return sorted(rows, key=str)


def test_manifest_equals_plain_trees(spark):
    rng = random.Random(3)
    rows = [("a", i * 7, sha(str(i))) for i in range(2500)]
    rows += [(None, rng.getrandbits(63) * rng.choice([1, -1]), sha("n", str(i))) for i in range(300)]
    rows += [("", 5, sha("x")), ("b", 3, sha("y")), ("b", 3, sha("z")), ("b", 3, sha("z"))]
    rows += [("b", None, sha("y")), ("b", None, sha("z")), ("é", 1, sha("y"))]
    rng.shuffle(rows)
    assert by_text(manifest(spark, rows)) == by_text(plain_manifest(rows))


@pytest.mark.parametrize("rows", [[], [("a", 5, sha("x"))]])
def test_smallest_tables(spark, rows):
    assert manifest(spark, rows) == plain_manifest(rows)


def test_leaf_digest_tells_values_apart(spark):
    frame = spark.createDataFrame([(12, "é", None), (1, "2", "-"), (None, None, "")], "a long, b string, c string")
    found = [r[0] for r in frame.select(mm.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [sha("2:12", "2:é", "-"), sha("1:1", "1:2", "1:-"), sha("-", "-", "0:")]


def test_other_columns_pass_through(spark):
    rows = [("a", i, sha(str(i)), "kept", "old") for i in range(4)]
    frame = spark.createDataFrame(rows, f"{ROWS}, tree string, root string")
    found = mm.merkle_manifest(frame, "source", "doc_id", "leaf")
    assert found.columns == ["source", "doc_id", "leaf", "tree", "slot", "subroot", "root", "proof"]
    assert {r.tree for r in found.collect()} == {"kept"} and "old" not in {r.root for r in found.collect()}


def test_only_changed_copies_fail(spark):
    """Received texts are made up for the test; some differ from the original."""
    rows = [(i, "s", "en", 3, f"a\n{i}", f"a\n{i}" if i % 3 else f"a{i}") for i in range(20)]
    rows += [(20, None, None, None, None, None), (21, None, None, None, None, ""), (22, "s", "en", 0, "", "")]
    schema = "doc_id long, source string, lang string, n_chars long, text string, received string"
    found = {r.doc_id: r for r in verified_documents(spark.createDataFrame(rows, schema)).collect()}
    assert {i for i, r in found.items() if not r.verified} == {0, 3, 6, 9, 12, 15, 18, 21}
    assert len({r.root for r in found.values()}) == 1 and found[1].folded_root == found[1].root
