"""Principal components of event-window word counts.

X is an n x d matrix: one row per word occurring in any group, one column
per (source, event) group sorted by label, cells the counts (0 where
absent). C is the population covariance of the columns (divide by n, zero
cells included)::

    C_ij = G_ij / n - S_i S_j / n^2,   G = X^T X,  S = column sums.

* :func:`group_covariance` computes G exactly with block products (see
  :mod:`corpuslens.operators.gram`). It serves the covariance table and, through
  :func:`decompose`, the list of all d eigenvalues, for which the d x d matrix
  must fit on the driver.
* :func:`top_components` never forms C. It runs subspace iteration with
  Rayleigh-Ritz steps; each step is one Spark job over the cached sparse
  cells computing ``X^T (X V)`` task by task, and only a d x b block comes
  back. It serves loadings and scores for any number of groups.

Eigenvectors are unit length and signed so that their largest-magnitude
entry is positive (the earlier group in label order wins a tie).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.operators.dense import materialize
from corpuslens.operators.events import group_names
from corpuslens.operators.gram import column_pair_sums, every_pair


def sign_normalize(vectors: np.ndarray) -> np.ndarray:
    """Flip columns so that each one's largest-magnitude entry is positive."""
    out = vectors.copy()
    for k in range(out.shape[1]):
        idx = int(np.argmax(np.abs(out[:, k])))
        if out[idx, k] < 0:
            out[:, k] = -out[:, k]
    return out


# --------------------------------------------------------------------------
# exact covariance


def _count_products(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray]:
    return (x.T @ y,)


def group_covariance(cells: DataFrame) -> DataFrame:
    """``(group_i, group_j, cov)`` for every ordered pair of groups.

    ``cells`` is ``(word, names, count)`` with non-zero counts and one row
    per (word, group). Pairs of groups without a common word get a
    non-positive covariance, not a missing row.
    """
    gram = materialize(column_pair_sums(cells, "names", _count_products, ["value"], totals=True))
    n = gram.where("label_a is null and label_b is null").select("value").scalar()
    singles = gram.where("label_a is not null and label_b is null").select(
        F.col("label_a").alias("label"), F.col("value").alias("sum")
    )
    cov = (F.coalesce("value", F.lit(0.0)) * n - F.col("sum_a") * F.col("sum_b")) / (n * n)
    return every_pair(singles, gram).select(
        F.col("label_a").alias("group_i"), F.col("label_b").alias("group_j"), (cov + F.lit(0.0)).alias("cov")
    )


@dataclass
class Decomposition:
    """Leading part of the eigen decomposition of a group covariance, in descending order."""

    names: list[str]
    eigenvalues: np.ndarray
    vectors: np.ndarray  # d x k, unit columns, sign-normalized


def decompose(cov: DataFrame, k: int = 2, rel_zero: float = 1e-9) -> Decomposition:
    """All eigenvalues and the first ``k`` vectors, by ``numpy.linalg.eigh`` on the driver.

    The ``d x d`` covariance is collected. Eigenvalues of tiny magnitude are
    set to 0. Fails if ``k > d``.
    """
    table = cov.select("group_i", "group_j", "cov").toArrow()
    names = sorted(set(table.column("group_i").to_pylist()))
    d = len(names)
    _check_components(k, d)
    index = pd.Series(np.arange(d), index=names)
    gi = index.loc[table.column("group_i").to_pylist()].to_numpy()
    gj = index.loc[table.column("group_j").to_pylist()].to_numpy()
    c = np.zeros((d, d))
    c[gi, gj] = table.column("cov").to_numpy()
    c = (c + c.T) / 2.0
    values, vectors = np.linalg.eigh(c)
    order = np.argsort(values)[::-1]
    values = values[order]
    vectors = vectors[:, order]
    top = abs(values[0]) if d else 0.0
    values = np.where(np.abs(values) < rel_zero * top, 0.0, values)
    values = np.maximum(values, 0.0)
    return Decomposition(names, values, sign_normalize(vectors[:, :k]))


def _check_components(k: int, d: int) -> None:
    if k > d:
        raise ValueError(f"k = {k} components need at least {k} groups; found {d}")


def loadings_frame(spark: SparkSession, dec: Decomposition) -> DataFrame:
    """``(component, names, loading)`` from a decomposition."""
    rows = [
        (k + 1, name, float(dec.vectors[i, k]) + 0.0)
        for k in range(dec.vectors.shape[1])
        for i, name in enumerate(dec.names)
    ]
    return spark.createDataFrame(rows, "component int, names string, loading double")


def variance_frame(spark: SparkSession, dec: Decomposition) -> DataFrame:
    """``(component, eigenvalue, share)`` for all d components."""
    total = float(dec.eigenvalues.sum())
    rows = [
        (i + 1, float(v) + 0.0, (float(v) / total if total > 0 else 0.0) + 0.0)
        for i, v in enumerate(dec.eigenvalues)
    ]
    return spark.createDataFrame(rows, "component int, eigenvalue double, share double")


def leading_variance(cells: DataFrame, k: int = 2) -> DataFrame:
    """``(component, eigenvalue, share)`` of the first ``k`` components, for any number of groups.

    The shares need only the total variance besides, which is summed group by
    group, so no covariance matrix is made.
    """
    n = F.lit(cells.select("word").distinct().count())
    mean = F.sum("count") / n
    variances = cells.groupBy("names").agg((F.sum(F.col("count").cast("double") * F.col("count")) / n - mean * mean).alias("variance"))
    total = variances.agg(F.sum("variance")).first()[0]
    rows = [(i + 1, float(v), float(v) / total if total > 0 else 0.0) for i, v in enumerate(top_components(cells, k).eigenvalues[:k])]
    return cells.sparkSession.createDataFrame(rows, "component int, eigenvalue double, share double")


def xy_frame(spark: SparkSession, dec: Decomposition) -> DataFrame:
    """One row per group: ``names, x, y`` and the two eigenvalues ``ev1, ev2``."""
    ev1, ev2 = (float(v) for v in dec.eigenvalues[:2])
    rows = [(n, float(x) + 0.0, float(y) + 0.0, ev1, ev2) for n, (x, y) in zip(dec.names, dec.vectors[:, :2])]
    return spark.createDataFrame(rows, "names string, x double, y double, ev1 double, ev2 double")


def scores(cells: DataFrame, loadings: DataFrame) -> DataFrame:
    """``(word, pc1, pc2)``: uncentred projection of each word's counts.

    ``pc_k = sum over groups of count * loading_k``; absent cells add 0.
    """
    wide = loadings.groupBy("names").agg(
        F.sum(F.when(F.col("component") == 1, F.col("loading")).otherwise(0.0)).alias("l1"),
        F.sum(F.when(F.col("component") == 2, F.col("loading")).otherwise(0.0)).alias("l2"),
    )
    joined = cells.join(wide, "names")
    return joined.groupBy("word").agg(
        (F.sum(F.col("count") * F.col("l1")) + F.lit(0.0)).alias("pc1"),
        (F.sum(F.col("count") * F.col("l2")) + F.lit(0.0)).alias("pc2"),
    )


# --------------------------------------------------------------------------
# iterative top components


def _product_fn(block: np.ndarray):
    d, b = block.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z = np.zeros((d, b))
        seen = False
        for rb in batches:
            if rb.num_rows == 0:
                continue
            groups, counts = rb.column(0), rb.column(1)
            offsets = groups.offsets.to_numpy()
            cols = groups.flatten().to_numpy().astype(np.int64)
            x = counts.flatten().to_numpy()
            rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            n_rows = len(offsets) - 1
            for j in range(b):
                y = np.bincount(rows, weights=x * block[cols, j], minlength=n_rows)
                z[:, j] += np.bincount(cols, weights=x * y[rows], minlength=d)
            seen = True
        if seen:
            gi, j = np.meshgrid(np.arange(d, dtype=np.int32), np.arange(b, dtype=np.int32), indexing="ij")
            yield pa.RecordBatch.from_arrays(
                [pa.array(gi.ravel()), pa.array(j.ravel()), pa.array(z.ravel())], names=["gi", "j", "z"]
            )

    return run


def top_components(
    cells: DataFrame,
    k: int = 2,
    block: int = 32,
    tol: float = 1e-11,
    max_iter: int = 300,
    seed: int = 0,
) -> Decomposition:
    """Top ``k`` eigenpairs of the group covariance by subspace iteration.

    ``cells`` is ``(word, names, count)``. Each word's row is gathered once into
    two arrays (group ids and counts, at most d entries) and persisted; each
    iteration ships a d x ``block`` matrix to the tasks, which compute their
    share of ``X^T (X V)`` on the Arrow batches without converting rows, and the
    partial products are summed. The driver then centres
    (``C V = X^T X V / n - m m^T V``). Stops when the residual norms of the top
    ``k`` Ritz pairs fall below ``tol`` times the largest Ritz value.
    """
    spark = cells.sparkSession
    cells = cells.select("word", "names", "count").persist()
    names = group_names(cells)
    d = len(names)
    labels = spark.createDataFrame(list(enumerate(names)), "gi int, names string")
    indexed = (
        cells.join(labels, "names")
        .groupBy("word")
        .agg(F.collect_list(F.struct("gi", F.col("count").cast("double").alias("x"))).alias("_e"))
        .select(F.col("_e.gi").alias("groups"), F.col("_e.x").alias("counts"))
        .persist()
    )
    try:
        _check_components(k, d)
        exploded = indexed.select(F.explode(F.arrays_zip("groups", "counts")).alias("e"))
        stats = exploded.groupBy(F.col("e.groups").alias("gi")).agg(F.sum("e.counts").alias("s")).toArrow()
        n_words = indexed.count()
        sums = np.zeros(d)
        sums[stats.column("gi").to_numpy()] = stats.column("s").to_numpy()
        mean = sums / n_words
        b = min(d, max(block, k + 2))
        rng = np.random.default_rng(seed)
        v, _ = np.linalg.qr(rng.standard_normal((d, b)))
        values = np.zeros(k)
        ritz = v[:, :k]
        schema = "gi int, j int, z double"
        for _ in range(max_iter):
            z = np.zeros((d, b))
            parts = indexed.mapInArrow(_product_fn(v), schema)
            summed = parts.groupBy("gi", "j").agg(F.sum("z").alias("z")).toArrow()
            z[summed.column("gi").to_numpy(), summed.column("j").to_numpy()] = summed.column("z").to_numpy()
            cz = z / n_words - np.outer(mean, mean @ v)
            h = v.T @ cz
            h = (h + h.T) / 2.0
            theta, u = np.linalg.eigh(h)
            order = np.argsort(theta)[::-1]
            theta, u = theta[order], u[:, order]
            ritz = v @ u[:, :k]
            resid = np.linalg.norm(cz @ u[:, :k] - ritz * theta[:k], axis=0)
            values = theta[:k]
            if np.all(resid <= tol * max(abs(theta[0]), 1e-300)):
                break
            v, _ = np.linalg.qr(cz @ u)
        else:
            raise RuntimeError(f"{k} components did not converge in {max_iter} steps")
        return Decomposition(names, values, sign_normalize(ritz / np.linalg.norm(ritz, axis=0)))
    finally:
        indexed.unpersist()
        cells.unpersist()
