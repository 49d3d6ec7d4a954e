import numpy as np
from pyspark.sql import functions as F

from rollstat.llm import neighbours


def test_recall_order_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1000, 24)).astype(np.float32) * rng.uniform(0.5, 2, (1000, 1)).astype(np.float32)
    vectors[600:700] = 3 * vectors[600]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [None] + [1.0] * 23), (2060, [float("nan")] * 24), (2080, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("rank", F.lit("clash"))
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, 10).toPandas()
    assert set(found["query_id"]) == set(range(0, 1000, 20))
    exact, recall = vectors.astype(np.float64), []
    for query, result in found.groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1000), -scores)) if i != query][:10]
        result = result.sort_values("rank")
        assert result["rank"].tolist() == list(range(1, 11))
        assert np.allclose(scores[result["vec_id"]], result["score"], atol=1e-12)
        recall.append(np.isin(order, result["vec_id"]).mean())
    assert np.mean(recall) >= 0.9
    assert found[found["query_id"] == 600].sort_values("rank")["vec_id"].tolist() == list(range(601, 611))


def test_one_huge_vector_does_not_hide_the_others(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(2000, 24))
    vectors[1] *= 1e8
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 40 == 0, 10).toPandas()
    recall = []
    for query, result in found.groupby("query_id"):
        order = [i for i in np.argsort(-(vectors @ vectors[query])) if i != query][:10]
        recall.append(np.isin(order, result["vec_id"]).mean())
    assert len(recall) == 50 and np.mean(recall) >= 0.9


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 0.5), (2, 0.5)]
    assert neighbours.nearest_vectors(table.where("false"), F.col("vec_id") == 0).count() == 0
