"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.storage import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``a``, written so that the join back can split a hot one."""
    return stored(edges.groupBy("a").agg(F.min("b").alias("m")), "least-neighbour")


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, root.

    ``links`` has whole-number columns a and b; direction and repeats do not matter. Two
    steps alternate until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. The rounds needed grow with the logarithm
    of the longest chain, and a round costs two joins on narrow rows.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _nearest(both).select("a", F.least("a", "m").alias("m"))
        edges = stored(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        least = _nearest(edges)
        handed = edges.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(handed.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
