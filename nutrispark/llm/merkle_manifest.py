"""A manifest of hashed rows: one tree per group, and one over the groups.

Rows are the leaves of their group's tree in ascending order of id. A row's place
is the number of ids before it, read from compressed bitmaps of 64 ids a word and
a directory of their counts, so rows need not be sorted. Digests then go by place
into arrays of slots, one array per subtree of six levels, which is reduced in one
step. Each row gets the siblings on its way to the root: its proof.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutrispark.llm.storage import materialize
from nutrispark.operators.joins import with_dense_ids

# Consecutive nodes that become one.
FAN = 3

# Levels that one array of slots covers, and its slots.
LEVELS = 6
SLOTS = FAN**LEVELS

# An id's lowest bits are its place in a word; each directory level drops more.
_WORD_BITS = 6
_DIRECTORY_BITS = 15
_DIRECTORY_LEVELS = 4

# Comes before the words of all ids.
_NULL_WORD = -(1 << 64 - _WORD_BITS)


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else their UTF-8 length, ``:`` and text."""
    texts = [v.cast("string") for v in values]
    return _hash(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's siblings from the leaf to the root."""
    return _hash(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; another one if the leaf was changed."""
    return F.aggregate(proof, leaf, lambda node, step: _hash(F.concat(step["before"], node, step["after"])))


def _rows_before(words: DataFrame) -> DataFrame:
    """Add ``before``: rows of the tree in earlier words.

    A directory like that of a trie: each level sums up to 2**15 entries of the
    level below, so no step orders more than that.
    """
    levels = [words.select("tree", "word", "rows")]
    for _ in range(_DIRECTORY_LEVELS - 1):
        above = F.shiftright("word", _DIRECTORY_BITS).alias("word")
        levels.append(levels[-1].groupBy("tree", above).agg(F.sum("rows").alias("rows")))
    before = None
    for level in reversed(levels):
        # The highest level has fewer entries, of ids below and above zero.
        level = level.withColumn("above", F.lit(0) if before is None else F.shiftright("word", _DIRECTORY_BITS))
        earlier = Window.partitionBy("tree", "above").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
        level = level.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        if before is not None:
            upper = before.select("tree", F.col("word").alias("above"), F.col("before").alias("base"))
            level = level.join(upper, ["tree", "above"]).withColumn("before", F.col("before") + F.col("base"))
        before = level.select("tree", "word", "before")
    return words.join(before, ["tree", "word"])


def place_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``slot``, a row's place in its tree from 0; also return each tree's ``size``.

    ``rows`` has ``tree``, ``id`` and ``leaf``. Null ids come first. Rows that repeat
    an id follow each other by leaf; only words that hold such rows are sorted.
    """
    bit = F.when(F.col("id").isNull(), 0).otherwise(F.col("id").bitwiseAND(F.lit((1 << _WORD_BITS) - 1))).cast("int")
    placed = rows.withColumn("word", F.coalesce(F.shiftright("id", _WORD_BITS), F.lit(_NULL_WORD))).withColumn("bit", bit)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    bitmaps = placed.groupBy("tree", "word").agg(F.bit_or(mask).alias("bits"), F.count(F.lit(1)).alias("rows"))
    words = materialize(_rows_before(materialize(bitmaps, "id_bitmaps")), "id_directory")
    repeats = F.col("rows") > F.bit_count("bits")
    found = placed.join(words, ["tree", "word"])
    lower = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bit")))))
    slots = found.filter(~repeats).select(*rows.columns, (F.col("before") + lower).alias("slot"))
    if not words.filter(repeats).isEmpty():
        order = [F.col(c).asc_nulls_first() for c in ("tree", "id", "leaf")]
        ranked = with_dense_ids(found.filter(repeats), order, "rank")
        first = ranked.groupBy("tree", "word").agg(F.min("rank").alias("first"))
        ranked = ranked.join(first, ["tree", "word"])
        slots = slots.union(ranked.select(*rows.columns, (F.col("before") + F.col("rank") - F.col("first")).alias("slot")))
    return slots, words.groupBy("tree").agg(F.sum("rows").alias("size"))


def _item(array: Column, index: Column | int) -> Column:
    return F.get(array, F.lit(index) if isinstance(index, int) else index)


def _run(nodes: Column, place: Column) -> Column:
    """The nodes that become one with the node at ``place``."""
    return F.slice(nodes, F.floor(place / FAN).cast("int") * FAN + 1, F.lit(FAN))


def _reduced(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda i: _hash(F.array_join(_run(nodes, i * FAN), "")))


def _subtrees(nodes: DataFrame, passed: list[str]) -> DataFrame:
    """Digests of every subtree of up to ``SLOTS`` nodes: ``levels``, the lowest first.

    ``nodes`` has ``tree``, ``size``, ``slot``, ``node`` and the ``passed`` columns,
    which ``slots`` holds in the order of places.
    """
    block = F.floor(F.col("slot") / SLOTS).cast("long").alias("block")
    slots = F.array_sort(F.collect_list(F.struct("slot", "node", *passed))).alias("slots")
    keyed = nodes.groupBy("tree", "size", block).agg(slots)
    # A tree that fits in one array ends at its root, others go up all levels.
    height = reduce(lambda found, i: F.when(F.col("size") <= FAN**i, i).otherwise(found), reversed(range(LEVELS)), F.lit(LEVELS))
    steps = F.slice(F.sequence(F.lit(1), F.lit(LEVELS)), F.lit(1), height)
    grow = F.aggregate(
        steps,
        F.array(F.transform("slots", lambda s: s["node"])),
        lambda levels, _: F.concat(levels, F.array(_reduced(F.element_at(levels, -1)))),
    )
    return keyed.withColumn("levels", grow)


def _proof(levels: Column, place: Column) -> Column:
    """The siblings before and after a node on each level below the subtree's root."""

    def step(nodes: Column, level: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(float(FAN)), level)).cast("int")
        run, own = _run(nodes, at), at % FAN
        return F.struct(
            F.array_join(F.slice(run, F.lit(1), own), "").alias("before"),
            F.array_join(F.slice(run, own + 2, F.lit(FAN)), "").alias("after"),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def hash_trees(nodes: DataFrame, largest: int, passed: list[str]) -> DataFrame:
    """Root of each tree, and proof of each of its nodes.

    ``nodes`` has ``tree``, ``size`` (the tree's nodes, at most ``largest``), ``slot``
    from 0 and ``node``, a digest. Returns ``tree``, ``slot``, ``node``, the ``passed``
    columns, ``root`` and ``proof``. Arrays hold at most ``SLOTS`` nodes, so a
    large tree is spread over many tasks.
    """
    subtrees = _subtrees(nodes, passed)
    top = F.element_at(F.element_at("levels", -1), 1)
    if largest > SLOTS:
        size = F.ceil(F.col("size") / SLOTS).cast("long")
        roots = materialize(subtrees.select("tree", size.alias("size"), F.col("block").alias("slot"), top.alias("node")), "subtrees")
        upper = hash_trees(roots, -(-largest // SLOTS), [])
        subtrees = subtrees.join(upper.select("tree", F.col("slot").alias("block"), "root", F.col("proof").alias("upper")), ["tree", "block"])
    else:
        subtrees = subtrees.withColumn("root", top).withColumn("upper", F.array().cast("array<struct<before: string, after: string>>"))
    proven = F.transform("slots", lambda s, i: F.struct(s.alias("slot"), _proof(F.col("levels"), i).alias("proof")))
    return subtrees.select("tree", "root", "upper", F.explode(proven).alias("found")).select(
        "tree", "found.slot.*", "root", F.concat("found.proof", "upper").alias("proof")
    )


def merkle_manifest(rows: DataFrame, group_col: str, id_col: str, leaf_col: str) -> DataFrame:
    """Add ``slot``, ``subroot``, ``root`` and ``proof`` to every row.

    ``leaf_col`` holds the rows' digests as hexadecimal text, ``id_col`` 64-bit
    integers. A group's tree ends at its ``subroot``; the subroots in order of group
    (null first, else by bytes) make the tree that ends at ``root``. Null ids come
    first in their group; rows with equal ids are leaves of their own, in order of
    leaf. Other columns pass through, those with one of the four names are replaced.
    An empty table gives no rows.
    """
    kept = [c for c in rows.columns if c not in ("slot", "subroot", "root", "proof")]
    # A null group has the empty name, which no other group has.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    packed = rows.select(
        tree.alias("tree"), F.col(id_col).cast("long").alias("id"), F.col(leaf_col).alias("leaf"),
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
    )
    slots, sizes = place_rows(materialize(packed, "leaves"))
    nodes = slots.join(sizes, "tree").withColumnRenamed("leaf", "node")
    largest = sizes.agg(F.max("size")).first()[0] or 0
    proven = materialize(hash_trees(nodes, largest, ["row"]), "group_proofs")
    groups = with_dense_ids(proven.select("tree", F.col("root").alias("node")).distinct(), [F.col("tree")], "slot")
    count = sizes.count()
    ranked = groups.select(F.lit("").alias("tree"), F.lit(count).cast("long").alias("size"), F.col("slot") - 1, "node", F.col("tree").alias("name"))
    ranked = ranked.toDF("tree", "size", "slot", "node", "name")
    top = hash_trees(ranked, count, ["name"]).select(F.col("name").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("upper"))
    return proven.join(top, "tree").select(
        "row.*", "slot", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "upper").alias("proof")
    )
