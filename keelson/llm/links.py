"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.frames import materialize


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two long columns ``a`` and ``b``; nulls and links of a node with itself are
    ignored. Returns one row (``node``, ``root``) per node that has a link; the root's own row is
    included. Each step hangs larger neighbours on the smallest node a node knows, first from
    above and then from below, until every component is a star; the number of steps grows with
    the logarithm of the longest chain. Every step is written to the shared folder.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    edges = materialize(edges, "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        below = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(below, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(smaller.union(below).distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
