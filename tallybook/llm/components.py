"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and root for every node of links (a, b); nodes are connected exactly if they share the root.

    Each round joins every node to its first neighbour and keeps only links
    between the joined groups. The first round orders nodes by id, which
    settles stars around their smallest id at once; later ones order them by a
    hash that changes with the round, so that long chains shrink by a constant
    share each time.
    """
    links = stored(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    roots, turn = None, 0
    while not links.isEmpty():
        def order(node: str, turn: int = turn) -> Column:
            return F.struct((F.xxhash64(F.col(node), F.lit(turn)) if turn else F.lit(0).cast("long")).alias("place"), F.col(node).alias("node"))

        both = links.select("a", "b").union(links.select("b", "a"))
        parents = stored(both.groupBy("a").agg(F.min(order("b")).alias("first"))
                         .select(F.col("a").alias("node"), F.least(order("a"), F.col("first"))["node"].alias("root")), "parents")
        step = parents.toDF("root", "next")
        roots = parents if roots is None else stored(
            roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots")
        a, b = parents.toDF("a", "first"), parents.toDF("b", "second")
        links = stored(links.join(a, "a").join(b, "b").filter("first <> second")
                       .select(F.least("first", "second").alias("a"), F.greatest("first", "second").alias("b")).distinct(), "links")
        turn += 1
    return roots if roots is not None else links.toDF("node", "root")
