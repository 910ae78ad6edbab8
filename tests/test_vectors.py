"""Principal components of vector columns against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from corpuslens.operators.vectors import vector_components
from corpuslens.plans import queries


def _expected(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(values))])


@pytest.fixture(scope="module")
def made_up(spark):
    x = np.random.default_rng(3).normal(size=(60, 4)) * [5, 3, 1, 0.5] + 2
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(100, None), (101, [1.0, None, 1.0, 1.0]), (102, [float("nan")] * 4), (103, [float("inf"), 0.0, 0.0, 0.0])]
    return x, spark.createDataFrame(rows, "id long, v array<double>")


@pytest.mark.parametrize("as_vector", [False, True])
def test_components(made_up, as_vector):
    x, table = made_up
    if as_vector:
        table = table.where("id < 100").select("id", array_to_vector("v").alias("v"))
    values, vectors = _expected(x)
    found = vector_components(table, "v", ["id"], 2)
    scores = np.array([tuple(r) for r in found.scores.orderBy("id").collect()])
    assert scores[:, 0].tolist() == list(range(60))
    np.testing.assert_allclose(scores[:, 1:], x @ vectors[:, :2], atol=1e-9)
    variance = found.variance.orderBy("component").toPandas()
    np.testing.assert_allclose(variance["eigenvalue"], values, atol=1e-9)
    np.testing.assert_allclose(variance["share"], values / values.sum(), atol=1e-9)
    loadings = found.loadings.orderBy("component", "element").toPandas()["loading"].to_numpy()
    np.testing.assert_allclose(loadings.reshape(2, 4).T, vectors[:, :2], atol=1e-9)


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0], [2.0]], [[1.0, 2.0], [1.0, 2.0, 3.0]]])
def test_unusable_vectors_fail(spark, vectors):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, v array<double>")
    with pytest.raises(ValueError, match="one length"):
        vector_components(table, "v", ["id"])


def test_embedding_scores(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").toPandas()
    x = np.stack(table["embedding"]).astype(float)
    scores = queries.vector_pca(spark, sf001).orderBy("vec_id").toPandas()
    assert scores["vec_id"].tolist() == table["vec_id"].tolist()
    np.testing.assert_allclose(scores[["pc1", "pc2"]], x @ _expected(x)[1][:, :2], atol=1e-8)
