"""Connected components of an undirected graph given as a table of links.

Each round rewires links towards the smallest node in reach: first every node
hands its larger neighbours to its smallest neighbour, then every node hands
its smaller neighbours to the smallest of them. A component shrinks to a star
around its smallest node in a number of rounds that grows with the logarithm of
its longest chain. A round only takes minimums per node and joins them back, so
a node with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import materialize


def _to_least(links: DataFrame) -> DataFrame:
    """Links from ``node`` to ``other``, with ``least``: the node's smallest neighbour or itself."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.min("node")).alias("least"))
    return links.join(least, "node")


def _rewired(links: DataFrame) -> DataFrame:
    """One round; links run from the larger node to the smaller, in and out."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    large = (_to_least(both).where(F.col("other") > F.col("node"))
             .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
    small = _to_least(large)
    return (small.select(F.explode(F.array(
        F.struct(F.col("node"), F.col("least").alias("other")),
        F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("link"))
        .select("link.*").where(F.col("node") != F.col("other")).distinct())


def component_roots(links: DataFrame, node: str, other: str) -> DataFrame:
    """(node, root) for every linked node but the roots: the smallest node of its component.

    Self-links, repeated links and links in both directions are fine; nulls are ignored.
    """
    pair = links.select(F.col(node).alias("a"), F.col(other).alias("b")).where("a != b")
    current = materialize(pair.select(F.greatest("a", "b").alias("node"),
                                      F.least("a", "b").alias("other")).distinct(), "links")

    def state(table: DataFrame):
        """Count and hash of the links: the same after a round that changed nothing."""
        hashed = F.xxhash64("node", "other")
        return table.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(hashed % 1_000_003)).first()

    before = state(current)
    while before[0]:
        current = materialize(_rewired(current), "links")
        after = state(current)
        if after == before:
            break
        before = after
    return current.select("node", F.col("other").alias("root"))
