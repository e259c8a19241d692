"""Connected components of a graph given as a table of edges.

Large-star and small-star steps take turns. In a large star every node points its larger
neighbours at the smallest node it knows, in a small star its smaller ones. Both keep the
components as they are, and the edges become one star around the smallest node of each
component in a number of rounds that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.sources.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 30))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges (the first two columns, of one orderable type) to ``node, component``.

    ``component`` is the smallest node that can be reached, itself included. Only nodes of at
    least one edge to another node are listed. Null ends, loops and repeated edges do not
    count. Each step's minima are stored, so that the join on a node with very many
    neighbours can be split.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    edges = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges = stored(edges, "components")
    before, now = None, _fingerprint(edges)
    while now != before and now[0]:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = stored(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")), "components")
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        large = stored(large.distinct(), "components")
        least = stored(large.groupBy("high").agg(F.min("low").alias("least")), "components")
        small = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stored(small.union(least.select("high", "least")).distinct(), "components")
        before, now = now, _fingerprint(edges)
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
