"""Principal components of a column of vectors.

The rows are the observations and the vector's elements the variables. MLlib
sums the ``d x d`` covariance over the cluster and decomposes it on the
driver, so ``d`` is bounded by driver memory and the number of rows is not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.operators.pca import sign_normalize


@dataclass
class VectorComponents:
    """Leading components of a vector column."""

    scores: DataFrame  # (*keys, pc1, pc2, ...)
    loadings: DataFrame  # (component, element, loading)
    variance: DataFrame  # (component, eigenvalue, share), all d components


def vector_components(table: DataFrame, column: str, keys: list[str], k: int = 2) -> VectorComponents:
    """Top ``k`` principal components of ``column``, an array of numbers or an MLlib vector.

    Rows whose vector is NULL or has a NULL, NaN or infinite element are left
    out of everything. The others must number at least two and share one length
    of at least ``k``, else a ValueError is raised. Eigenvalues are those of the population covariance. Each
    component has unit length and a positive largest-magnitude element. Scores
    are plain dot products with the vectors as they are, not centred.
    """
    is_vector = isinstance(table.schema[column].dataType, VectorUDT)
    numbers = vector_to_array(F.col(column)) if is_vector else F.col(column).cast("array<double>")
    finite = F.forall("_x", lambda e: e.isNotNull() & (F.abs(e) < float("inf")))
    rows = table.select(*[F.col(c) for c in keys], numbers.alias("_x")).where(F.col("_x").isNotNull() & finite)

    shape = rows.agg(F.count(F.lit(1)).alias("n"), F.min(F.size("_x")).alias("low"), F.max(F.size("_x")).alias("d")).first()
    if shape["n"] < 2 or shape["low"] != shape["d"] or shape["d"] < k:
        raise ValueError(
            f"{column!r} needs two or more vectors of one length >= {k}; "
            f"found {shape['n']} with lengths {shape['low']} to {shape['d']}"
        )
    n, d = shape["n"], shape["d"]
    features = rows.select(array_to_vector("_x").alias("features"))
    model = PCA(k=d, inputCol="features", outputCol="_scores").fit(features)
    total = features.select(Summarizer.variance(F.col("features"))).first()[0].toArray().sum() * (n - 1) / n
    vectors = sign_normalize(model.pc.toArray()[:, :k])

    spark = table.sparkSession
    loadings = [(c + 1, e, float(vectors[e, c])) for c in range(k) for e in range(d)]
    shares = [float(s) if total > 0 else 0.0 for s in model.explainedVariance.toArray()]
    return VectorComponents(
        rows.select(*keys, *[_dot("_x", vectors[:, c]).alias(f"pc{c + 1}") for c in range(k)]),
        spark.createDataFrame(loadings, "component int, element int, loading double"),
        spark.createDataFrame(
            [(c + 1, s * float(total), s) for c, s in enumerate(shares)], "component int, eigenvalue double, share double"
        ),
    )


def _dot(column: str, weights) -> Column:
    products = F.zip_with(column, F.lit(weights), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
