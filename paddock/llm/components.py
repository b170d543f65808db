"""Connected components of links between rows, found by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.staging import staged



def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph of links ``a``, ``b`` between long ids; nulls link nothing.

    Returns ``node`` and ``component``, the smallest id of its component, for every
    node with a link to another.  Links turn step by step into stars around the
    smallest ids: each node first hands its larger neighbours, then its smaller
    ones, to the smallest id it knows.  The number of steps grows with the
    logarithm of the longest chain; no step gathers a component in one place.
    """
    stars, before = oriented(links.select("a", "b")), None
    while True:
        stars = staged(stars, "components")
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if now == before:
            return stars.select("node", F.col("root").alias("component"))
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = oriented(both.join(least, "node").where("root > node").select(
            F.col("root").alias("a"), F.least("node", "least").alias("b")))
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.col("root").alias("a"), F.col("least").alias("b"))
        stars = oriented(smaller.union(least))


def oriented(links: DataFrame) -> DataFrame:
    """Distinct links from the larger id, ``node``, to the smaller, ``root``."""
    a, b = (F.col(name) for name in links.columns)
    return links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
