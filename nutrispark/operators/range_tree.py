"""A tree over numbered places, to answer range questions from summaries.

Places are grouped into nodes of eight, these again by eight, and so on. Any range of
places consists of at most 14 whole nodes a level, so a question that each node has
answered for itself needs few rows, however many places the range has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NODE_BITS = 3

NODES = "array<struct<level:int,node:bigint>>"


def tree_levels(last_place: int) -> list[int]:
    """Levels of a tree over places up to ``last_place``, from single places up."""
    return list(range(max(1, -(-last_place.bit_length() // NODE_BITS))))


def node_of(place: Column, level: int) -> Column:
    """The node of a level that holds a place."""
    return F.shiftright(place, NODE_BITS * level)


def span(first: Column, last: Column) -> Column:
    """Whole numbers from ``first`` to ``last``, none if that is before it."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def range_nodes(first: Column, last: Column, levels: list[int]) -> Column:
    """The fewest nodes that together hold exactly the places ``first`` to ``last``."""

    def inside(level: int) -> tuple[Column, Column]:
        """First whole node of the range, and the one after the last."""
        return node_of(first + ((1 << NODE_BITS * level) - 1), level), node_of(last + 1, level)

    def at_level(nodes: Column, level: int) -> Column:
        return F.transform(nodes, lambda node: F.struct(F.lit(level).alias("level"), node.alias("node")))

    found = []
    for level in levels:
        start, stop = inside(level)
        nodes = span(start, stop - 1)
        if level != levels[-1]:
            # What whole nodes of the next level hold is left to that level.
            above, after = (F.shiftleft(n, NODE_BITS) for n in inside(level + 1))
            nodes = F.when(above < after, F.concat(span(start, above - 1), span(after, stop - 1))).otherwise(nodes)
        found.append(at_level(nodes, level))
    return F.concat(*found).cast(NODES)
