"""Connected components of a graph that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollstat.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(id, component)`` for every id in ``links(a, b)``; component is the smallest id reachable.

    Large-star and small-star steps take turns: each node hands its neighbours
    to the smallest of them until every component is a star around its smallest
    id.  Each step is written to the shared folder, so lineage stays short.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lower, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(lower).distinct(), "stars")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
