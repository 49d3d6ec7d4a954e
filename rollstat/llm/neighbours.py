"""Approximate nearest neighbours by inner product, with a permutation index."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollstat.llm.common import python_ready

PIVOTS = 128             # at most 128, so that places in their order and differences fit in signed bytes
RERANKED = 0.25          # share of each block's vectors that is compared exactly
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024


class PivotIndex:
    """Permutation index of one block of vectors.

    Each vector is represented by the order in which the pivots are near to it.
    The inverted file of a pivot holds its place in the order of every vector.
    Vectors are lifted to one common length by an extra coordinate, so that the
    largest inner product and the nearest direction are the same vector.  What
    the lifts add alike for every pivot is left out, as beside a very long vector
    it would swallow the inner products.
    """

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, longest: float) -> None:
        self.vectors, self.pivots = vectors, pivots
        lift = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        squares = (pivots ** 2).sum(axis=1)
        short_of_longest = squares / (longest + np.sqrt(np.maximum(longest ** 2 - squares, 0)))
        self.files = np.ascontiguousarray(self.places(vectors @ pivots.T - np.outer(lift, short_of_longest)).T)

    @staticmethod
    def places(nearness: np.ndarray) -> np.ndarray:
        """Place of each pivot in the order from nearest to farthest, one row per vector."""
        order = np.argsort(-nearness, axis=1, kind="stable")
        places = np.empty(order.shape, dtype=np.int8)
        np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int8)[None, :], axis=1)
        return places

    def search(self, query: np.ndarray, query_places: np.ndarray, reranked: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows with the least footrule distance to the query, and their exact inner products."""
        footrule = np.abs(self.files - query_places[:, None]).sum(axis=0, dtype=np.int16)
        rows = np.arange(len(footrule)) if reranked >= len(footrule) else np.argpartition(footrule, reranked)[:reranked]
        return rows, (self.vectors[rows] * query).sum(axis=1)


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, pivots: np.ndarray, longest: float,
                 nearest: int) -> pd.DataFrame:
    """The ``nearest`` vectors of one block for each query of one block.

    Equal vectors are indexed once.  Of each, the ``nearest + 1`` smallest ids
    are kept, as no more can be in a result.
    """
    vectors = vectors.sort_values("id", ignore_index=True)
    values, group = np.unique(np.stack(vectors["vector"]).astype(np.float64), axis=0, return_inverse=True)
    copies = pd.DataFrame({"group": group.ravel(), "id": vectors["id"]})
    copies = copies[copies.groupby("group").cumcount() <= nearest].sort_values(["group", "id"])
    ids, starts = copies["id"].to_numpy(), np.searchsorted(copies["group"], np.arange(len(values) + 1))
    index = PivotIndex(values, pivots, longest)
    asked = np.stack(queries["vector"]).astype(np.float64)
    places = index.places(asked @ pivots.T)
    reranked = max(10 * nearest, math.ceil(RERANKED * len(values)))
    found = []
    for query, vector, order in zip(queries["id"], asked, places, strict=True):
        rows, scores = index.search(vector, order, reranked)
        best = np.argsort(-scores, kind="stable")
        best = best[scores[best] >= scores[best[min(nearest, len(best) - 1)]]]
        counts = starts[rows[best] + 1] - starts[rows[best]]
        hits = pd.DataFrame({
            "query_id": query, "score": np.repeat(scores[best], counts),
            "vec_id": np.concatenate([ids[starts[row]:starts[row + 1]] for row in rows[best]])})
        hits = hits[hits["vec_id"] != query].sort_values(["score", "vec_id"], ascending=[False, True])
        found.append(hits.head(nearest))
    return pd.concat(found)[["query_id", "vec_id", "score"]]


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """Rows ``(query_id, rank, vec_id, score)``: the vectors with the largest inner product for each query.

    Queries are the rows where ``is_query`` holds; every other row is searched
    too.  Ties go to the smaller id.  Rows without an id, and vectors that are
    null, zero, of another length than most, or hold a null or non-finite
    component, take no part.  Pivots are a fixed number of different vectors
    picked by a hash.  Every query meets every vector in blocks of bounded size, and of each
    block the share RERANKED with the most similar order of pivots is compared
    exactly; on uniformly random directions that finds about 98 % of the true
    neighbours, on clustered ones more.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    rows = python_ready(vectors).select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"),
                                        F.coalesce(is_query, F.lit(False)).alias("asks")) \
        .where(F.col("id").isNotNull() & usable).withColumn("size", F.size("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    facts = rows.agg(F.mode("size").alias("size"), F.max(squares).alias("squares"), F.count("*").alias("n"),
                     F.count_if("asks").alias("queries")).first()
    rows = rows.where(F.col("size") == F.lit(facts["size"])).drop("size")
    sample = rows.groupBy("vector").agg(F.min("id").alias("id")).orderBy(F.xxhash64("id"), "id").limit(PIVOTS)
    pivots = np.array([row.vector for row in sample.collect()], dtype=np.float64)
    longest = math.sqrt(facts["squares"] or 0)
    vector_blocks = max(1, math.ceil(facts["n"] / BLOCK_VECTORS))
    query_blocks = max(1, math.ceil(facts["queries"] / BLOCK_QUERIES))

    def block(number: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(number)).cast("int")

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    def search(queries: pd.DataFrame, block_vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block_vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(queries, block_vectors, pivots, longest, nearest)

    stored_rows = rows.select("id", "vector", block(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    asked = rows.where("asks").select("id", "vector", every(vector_blocks).alias("v"), block(query_blocks).alias("q"))
    kind = rows.schema["id"].dataType.simpleString()
    found = asked.groupBy("v", "q").cogroup(stored_rows.groupBy("v", "q")).applyInPandas(
        search, f"query_id {kind}, vec_id {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest) \
        .select("query_id", "rank", "vec_id", "score")
