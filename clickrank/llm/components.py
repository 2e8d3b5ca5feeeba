"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.tables import stored


def _links_between(pairs: DataFrame) -> DataFrame:
    """Each link of (a, b) once, from the lower node to the higher."""
    return stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b): the least node that it is connected to.

    Each round every node follows the first of its neighbours, if that comes before it, and links are drawn between the
    leaders instead. Links within one group vanish, so each round joins only what the last one left. Nodes are ordered by
    themselves and by a hash in turn: the first settles stars around their least node at once, the second halves chains,
    whatever their order. Leaders are minima, which are aggregated before they are shuffled, so a node with very many
    links is no burden to one task. Null nodes and links of a node to itself are left out.
    """
    left, rounds = _links_between(links), []
    while not left.isEmpty():
        turn = len(rounds)

        def ranked(node: str) -> Column:
            rank = F.xxhash64(node, F.lit(turn)) if turn % 2 else F.col(node)
            return F.struct(rank.alias("rank"), F.col(node).alias("leader"))

        ends = left.select(F.col("a").alias("node"), ranked("b").alias("near")).union(left.select("b", ranked("a")))
        first = ends.groupBy("node").agg(F.min("near").alias("near"))
        leaders = stored(first.select("node", F.least("near", ranked("node"))["leader"].alias("leader")), "leaders")
        rounds.append(leaders)
        left = _links_between(left.join(leaders.toDF("a", "one"), "a").join(leaders.toDF("b", "other"), "b").select(F.col("one").alias("a"), F.col("other").alias("b")))
    if not rounds:
        return left.toDF("node", "component")
    found = rounds.pop()
    while rounds:
        found = rounds.pop().join(found.toDF("leader", "last"), "leader", "left").select("node", F.coalesce("last", "leader").alias("leader"))
    found = stored(found, "leaders")
    names = found.groupBy("leader").agg(F.min("node").alias("component"))
    return stored(found.join(names, "leader").select("node", "component"), "components")
