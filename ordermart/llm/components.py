"""Connected components of a graph given as links, by alternating star operations.

Each round hangs every node's larger neighbours, then its smaller ones, on the
smallest node it knows (Kiveris et al., 2014). Links only ever shrink towards
stars, the number of rounds grows with the logarithm of the graph, and no step
gathers a component in one place: minima are combined before the shuffle and
the joins can split a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import Stored


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b) of longs to one row (node, root) per linked node; root is the smallest node reachable.

    Links from a node to itself and links with a null end are dropped; nodes
    without other links don't appear.
    """
    stars = Stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    seen = _digest(stars.df)
    while seen[0]:
        following = Stored(_small_star(_large_star(stars.df)), "links")
        stars.discard()
        stars, before = following, seen
        seen = _digest(stars.df)
        if seen == before:
            break
    roots = stars.df.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.df.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest.select("u", F.col("m").alias("v"))).distinct()
